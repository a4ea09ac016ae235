"""Plans: the lake's tables as pure DataFrame transforms (no I/O, no actions).

``silver`` cleans the feed, ``gold`` builds the twelve standing reports, and the
other modules hold further analyses of the same data.  Each ``<name>.sql`` file
beside them states the same table in plain SQL, used to check the plans.
"""
