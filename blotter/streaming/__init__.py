"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job returns a ``DataStreamWriter`` with its sink and checkpoint configured. Set a trigger and
call ``start``, or pass it to ``run_until_caught_up`` to process the available data and stop.
Restarting from the same checkpoint neither loses nor duplicates rows. Incidents can be reported
years late and must all be counted, so no job sets a watermark.
"""
