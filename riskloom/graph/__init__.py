"""The entity graph of accounts, devices and counterparties."""
