"""Structured Streaming jobs over the keyed message log.

Layout of one run (all under a run folder in the shared checkpoint root):

* ``seen``: ranges of the offsets that the run has read;
* ``parsed``: distinct messages, each parsed once, accepted or rejected;
* one folder per windowed job: its panes by hour, the clock of every partition
  of the log, and the windows it has published, in versions.
"""
