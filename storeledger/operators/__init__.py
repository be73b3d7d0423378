"""DataFrame -> DataFrame operators over the receipt log and exported receipts."""
