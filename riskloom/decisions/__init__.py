"""Derive rule hits, actions, queues and cases from features and scores."""
