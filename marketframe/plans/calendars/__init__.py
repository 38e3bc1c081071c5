"""Queries that build trading calendars and filter or group bars by date."""
