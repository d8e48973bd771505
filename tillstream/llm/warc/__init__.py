"""Web archives in the WARC 1.1 format: a deterministic sharded writer and a reader for committed archives."""
