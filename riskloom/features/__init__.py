"""Per-payment and per-login features."""
