"""Report tables for the leaderboards, charts and maps.

Each report reads the published summary and the prepared boundaries, and covers every region, year and connection
type unless filtered. Groups contain country or feature rows, so they stay small regardless of how many tiles were
aggregated.
"""
