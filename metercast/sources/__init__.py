"""Readers, sinks and the persistent tables that the jobs maintain."""
