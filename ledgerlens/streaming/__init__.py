"""Incremental jobs: captured pages and article captures as file streams.

Each micro-batch changes the story table only in the id ranges it touches, under a name made
of the stream's and the batch's (:mod:`ledgerlens.sources.story_ranges`). A batch replayed after
a stop finds its saved change, so a restart resumes where the stream left off.
"""
