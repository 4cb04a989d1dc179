"""Relational operators: staging, funnel, daily facts, checks, enrichment, sampling."""
