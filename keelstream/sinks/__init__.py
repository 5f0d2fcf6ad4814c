"""Writers and durable tables. All writes are idempotent and safe to retry after a failure."""
