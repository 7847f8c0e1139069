"""Structured Streaming jobs over folders where files of raw rows arrive.

Every job takes the landing folder, an output folder and a checkpoint location. Progress is
kept in the checkpoint, so a stopped job resumes where it stopped; writes are idempotent, so
a micro-batch replayed after a failure changes nothing.
"""
