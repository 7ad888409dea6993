"""Decoding, backfills, repairs and audits of orders and payments."""
