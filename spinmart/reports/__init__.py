"""Listening reports: charts, audience, sessions, subscriptions and traffic."""
