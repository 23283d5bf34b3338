"""Jobs that write to the store. Each is idempotent when retried with the same run id."""
