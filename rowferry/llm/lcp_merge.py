"""K-way merge of sorted string runs that skips comparisons on known common prefixes.

Implements the LCP loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017). LCP stands
for the length of the longest common prefix.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Sentinel for an exhausted run. Its LCP is lower than that of any real string, so it loses every comparison.
_EXHAUSTED = (b"", -1)


class FrontCoded(NamedTuple):
    """Front-coded sorted strings of up to 255 bytes: each one's LCP with its predecessor, length and suffix."""

    lcps: bytes
    lengths: bytes
    tails: bytes

    def strings(self) -> Iterator[tuple[bytes, int]]:
        """Yield each decoded string with its LCP."""
        string, start, tails = b"", 0, self.tails
        for lcp, length in zip(self.lcps, self.lengths):
            stop = start + length - lcp
            string = string[:lcp] + tails[start:stop]
            start = stop
            yield string, lcp


def compute_adjacent_lcps(
    rows: np.ndarray, lengths: np.ndarray | None = None
) -> np.ndarray:
    """Return the LCP of each row of a byte matrix with the previous row, ignoring padding past `lengths` if given."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    lcps = mismatches.argmax(axis=1).astype(np.uint8)
    return (
        lcps
        if lengths is None
        else np.minimum(lcps, np.minimum(lengths, np.roll(lengths, 1)))
    )


def merge_runs(runs: Sequence[FrontCoded]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the concatenated runs, and the LCP array of the sorted strings.

    Each tree node stores the loser of its comparison and that loser's LCP with the winner. After a string is output,
    its successor replays the comparisons up to the root, and every candidate on that path has a known LCP with the
    output string. The larger LCP wins without reading any bytes; on a tie, only the bytes after the LCP are compared.
    """
    height = max(len(runs) - 1, 0).bit_length()
    num_leaves = 1 << height
    streams = [run.strings() for run in runs] + [iter(())] * (num_leaves - len(runs))
    paths = [
        [(num_leaves + leaf) >> level for level in range(1, height + 1)]
        for leaf in range(num_leaves)
    ]

    # Initialize the tree as if every run began with an empty string, which is output first and discarded. The left
    # child wins every initial comparison, so each node holds the first run of its right subtree.
    heads = [b""] * num_leaves
    losers = [
        ((2 * node + 1) << (height - node.bit_length())) - num_leaves
        for node in range(num_leaves)
    ]
    loser_lcps = [0] * num_leaves
    run_ids, lcps = array("q"), bytearray()
    winner, lcp = 0, 0
    while lcp >= 0:
        run_ids.append(winner)
        lcps.append(lcp)
        heads[winner], lcp = next(streams[winner], _EXHAUSTED)
        for node in paths[winner]:
            opponent_lcp = loser_lcps[node]
            if opponent_lcp < lcp:
                continue
            opponent = losers[node]
            if opponent_lcp > lcp:
                losers[node], loser_lcps[node] = winner, lcp
                winner, lcp = opponent, opponent_lcp
            elif lcp >= 0:
                winner_head = heads[winner]
                opponent_head = heads[opponent]
                try:
                    while winner_head[opponent_lcp] == opponent_head[opponent_lcp]:
                        opponent_lcp += 1
                    opponent_wins = (
                        opponent_head[opponent_lcp] < winner_head[opponent_lcp]
                    )
                except IndexError:
                    opponent_wins = len(opponent_head) < len(winner_head)
                loser_lcps[node] = opponent_lcp
                if opponent_wins:
                    losers[node], winner = winner, opponent
    return _to_global_indices(
        np.frombuffer(run_ids, np.int64), np.frombuffer(lcps, np.uint8)
    )


def _to_global_indices(
    run_ids: np.ndarray, lcps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each output string's run id to its global index, dropping the placeholder that starts each run."""
    order_by_run = np.argsort(run_ids, kind="stable")
    valid_positions = order_by_run[np.diff(run_ids[order_by_run], prepend=-1) == 0]
    indices = np.full(len(run_ids), -1)
    indices[valid_positions] = np.arange(len(valid_positions))
    return indices[indices >= 0], lcps[indices >= 0]
