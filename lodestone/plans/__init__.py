"""Composed runs that read, transform and publish."""
