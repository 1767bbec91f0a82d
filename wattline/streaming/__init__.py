"""Continuous versions of the jobs, driven by a stream of landing-folder listings."""
