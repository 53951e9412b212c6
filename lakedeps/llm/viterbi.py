"""Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

_LANE_LENGTH = 128


def viterbi_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the run-length encoded Viterbi path through integer ``scores[step, label]`` for each row of steps.

    Returns the offsets of the runs and their labels. Ties prefer keeping the current label, then the smaller label.
    """
    num_steps = len(scores)
    penalties = np.full(num_steps, penalty, np.int32)
    row_starts = offsets[offsets < num_steps]
    penalties[row_starts] = 0
    trellis = _forward_pass(scores, penalties)

    switched = np.ones(trellis.shape, bool)
    switched[:, 1:] = trellis[:, :-1] < -penalty
    switched[:, row_starts] = True
    run_starts = np.maximum.accumulate(
        switched * np.arange(num_steps, dtype=np.int32), axis=1
    )
    bounds, labels = [num_steps], []
    while bounds[-1]:
        labels.append(trellis[:, bounds[-1] - 1].argmax())
        bounds.append(run_starts[labels[-1], bounds[-1] - 1])
    return np.array(bounds[::-1], np.int64), np.array(labels[::-1], np.int64)


def _forward_pass(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Compute the score of the best path ending at each ``[label, step]``, relative to the best score at that step.

    The steps are split into lanes that are processed together as vectors, initially from a zero state. Lanes are then
    recomputed from the previous lane's final state until no initial state changes. The result is exact, and converges
    quickly because the initial state soon stops affecting a path.
    """
    num_steps, num_labels = scores.shape
    num_lanes = -(-num_steps // _LANE_LENGTH)
    padding = -num_steps % _LANE_LENGTH
    emissions = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(num_lanes, _LANE_LENGTH, num_labels)
        .transpose(1, 2, 0)
    )
    switch_scores = -np.pad(penalties, (0, padding)).reshape(num_lanes, _LANE_LENGTH).T
    trellis = np.zeros(emissions.shape, np.int32)
    initial_states = np.zeros((num_labels, num_lanes), np.int32)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        lane_scores = np.take(emissions, stale_lanes, axis=2)
        previous = initial_states[:, stale_lanes]
        for current, switch_score in zip(lane_scores, switch_scores[:, stale_lanes]):
            current += np.maximum(previous, switch_score)
            current -= current.max(axis=0)
            previous = current
        trellis[:, :, stale_lanes] = lane_scores
        stale_lanes = (
            np.flatnonzero((initial_states[:, 1:] != trellis[-1, :, :-1]).any(axis=0))
            + 1
        )
        initial_states[:, 1:] = trellis[-1, :, :-1]
    return trellis.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_steps]
