"""Table scans, forecast payload decoding and writers."""
