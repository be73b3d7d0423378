"""Named jobs over a folder of tables: batch reports and receipt publishing."""
