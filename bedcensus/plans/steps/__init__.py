"""Individual load and report steps that run in isolation on a directory of tables.

Use these to inspect a step's intermediate output when debugging a count or metric. They are built from
the same operators and expressions as the jobs.
"""
