"""The first hour a commit is in force, against a pairwise check over small hand-built rows."""

import datetime as dt
import random

from tidepool.operators.offsets import first_hour_in_force

H = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)


def _brute(commits, grid, last_hour):
    out = set()
    for p, o, t in commits:
        hours = [h for (gp, h, n) in grid if gp == p and h + H > t and n >= o and h <= last_hour]
        if hours:
            out.add((p, o, t, min(hours)))
    return out


def test_first_hour_in_force_matches_pairwise(spark):
    rng = random.Random(7)
    grid, commits = [], []
    for p in range(3):
        produced = 0
        for i in range(12):
            produced += rng.choice([0, 0, 1, 3, 5])
            grid.append((p, T0 + i * H, produced))
        for _ in range(25):
            # commit times on, just before and just after hour boundaries
            t = T0 + rng.randrange(-2, 15) * H + dt.timedelta(seconds=rng.choice([0, 0, 1, 1799, 3599]))
            commits.append((p, rng.randrange(0, produced + 4), t))
    # a commit equal to a count reached at several hours, and one past every count
    commits += [(0, grid[5][2], T0), (1, 10**9, T0)]
    commits = list(set(commits))
    last_hour = T0 + 11 * H
    g = spark.createDataFrame(grid, "partition int, hour_start timestamp, produced bigint")
    c = spark.createDataFrame(commits, "partition int, committed_offset bigint, committed_at timestamp")
    got = {(r.partition, r.committed_offset, r.committed_at, r.hour_start)
           for r in first_hour_in_force(c, g, last_hour).collect()}
    assert got == _brute(commits, grid, last_hour)
