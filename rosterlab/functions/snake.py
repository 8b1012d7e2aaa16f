"""Snake draft simulation over a small player pool, vectorized across seats."""

import numpy as np


def simulate_picks_by_seat(
    positions: np.ndarray,
    value_ranks: np.ndarray,
    starter_slots: np.ndarray,
    n_seats: int,
    seats: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the picks per round for each of `seats` under two draft scenarios.

    In the first, only that seat drafts by value. In the second, every seat drafts by points.

    Players are indexed by descending points; seats and positions are zero-based. A seat takes the
    best player at any position whose `starter_slots` it has not filled. A skipped pick is -1.
    """
    sentinel = len(positions)
    # Value and points rank players identically within a position, so the draft state is just the
    # head of each position's queue.
    queues = np.full((len(starter_slots), sentinel + 1), sentinel)
    for position, queue in enumerate(queues):
        players = np.flatnonzero(positions == position)
        queue[: len(players)] = players
    value_ranks = np.append(value_ranks, value_ranks.max() + 1)

    value_seats = np.append(seats, -1)
    drafts = np.arange(len(value_seats))
    all_positions = np.arange(len(starter_slots))
    heads = np.zeros((len(drafts), len(starter_slots)), int)
    open_slots = np.tile(starter_slots, (n_seats, len(drafts), 1))
    picks = np.full((n_seats, len(drafts), starter_slots.sum()), -1)
    for round_index in range(starter_slots.sum()):
        for seat in range(n_seats)[:: -1 if round_index % 2 else 1]:
            candidates = np.where(
                open_slots[seat] > 0, queues[all_positions, heads], sentinel
            )
            picked_positions = np.where(
                (value_seats == seat)[:, None], value_ranks[candidates], candidates
            ).argmin(1)
            picked_players = candidates[drafts, picked_positions]
            heads[drafts, picked_positions] += picked_players < sentinel
            open_slots[seat, drafts, picked_positions] -= picked_players < sentinel
            picks[seat, :, round_index] = np.where(
                picked_players < sentinel, picked_players, -1
            )
    return picks[seats, drafts[:-1]], picks[seats, -1]
