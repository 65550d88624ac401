"""Readers: the raw feed, the station registry, landed CSV lines and written reports."""
