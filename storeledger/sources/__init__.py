"""Sources: the receipt log as a batch table or a stream, and the stored tables."""
