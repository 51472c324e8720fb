"""Log readers with explicit schemas, and idempotent result writers."""
