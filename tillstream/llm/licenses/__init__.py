"""Licence detection: reference notices, a positional index of their rare words, and a corpus scanner."""
