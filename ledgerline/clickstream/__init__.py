"""Clickstream feeds: landing, checkout gate, day documents and funnel."""
