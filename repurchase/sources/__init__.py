"""Readers and writers: the Parquet tables, the typed transaction log, the
delivered semicolon-separated export files and the prediction files."""
