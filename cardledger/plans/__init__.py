"""Declarative DataFrame builds: staging, current tables, marts, reports, checks, history."""
