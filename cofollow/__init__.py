"""cofollow: follow-graph recommendations and word counting as Spark DataFrame jobs.

The central table is the edge table ``(follower_id bigint, followee_id bigint)``.
Operators in :mod:`cofollow.operators` turn it into follower indexes, co-follower
pairs, scores and ranked candidate lists; :mod:`cofollow.plans` chains them into
complete recommendation plans; :mod:`cofollow.sources` reads and writes the text
forms (adjacency lists, signed indexes, ``key<TAB>value`` lines);
:mod:`cofollow.jobs` runs each job over a folder of Parquet tables; and
:mod:`cofollow.streaming` keeps results current while rows arrive.
"""

__version__ = "0.1.0"
