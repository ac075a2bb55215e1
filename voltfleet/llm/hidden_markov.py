"""Forward and backward recursions of a hidden Markov model over many token sequences at once.

Sequences are laid out step by step: the first tokens of all sequences, then the second ones and so
on, longest sequence first, so that each step is one product of small matrices. Sequences longer
than ``PIECE`` tokens are cut; the pieces run side by side, and the product of each piece's
transition matrices carries the state from one piece to the next. The results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PIECE = 1024


@dataclass
class Layout:
    """Where the tokens of a block of sequences stand in step order.

    ``order`` gives the token number at each place, ``steps`` the place at which each step starts,
    ``sequence`` the sequence of each piece (pieces by falling length) and ``number`` which of its
    pieces that is.
    """

    order: np.ndarray
    steps: np.ndarray
    sequence: np.ndarray
    number: np.ndarray
    length: np.ndarray

    @staticmethod
    def of(lengths: np.ndarray, piece: int = PIECE) -> Layout:
        """Layout of sequences of at least one token each, stored one after the other."""
        pieces = -(-lengths // piece)
        sequence = np.repeat(np.arange(len(lengths)), pieces)
        number = np.arange(len(sequence)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(lengths[sequence] - number * piece, piece)
        start = (np.cumsum(lengths) - lengths)[sequence] + number * piece
        by_length = np.argsort(-length, kind="stable")
        sequence, number, length, start = (a[by_length] for a in (sequence, number, length, start))
        longest = int(length[0]) if len(length) else 0
        active = np.searchsorted(-length, -np.arange(longest), side="left")  # pieces longer than each step
        steps = np.concatenate([[0], np.cumsum(active)])
        step = np.repeat(np.arange(longest), active)
        return Layout(start[np.arange(steps[-1]) - steps[step]] + step, steps, sequence, number, length)

    def last(self) -> np.ndarray:
        """Place of the last token of each piece."""
        return self.steps[self.length - 1] + np.arange(len(self.length))


def _starts(layout: Layout, emission: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, dict[tuple[int, int], np.ndarray]]:
    """Predicted states at the first token of each piece, and the transfer matrices of the pieces of cut sequences."""
    states = len(first)
    start = np.repeat(first[:, None], len(layout.length), axis=1)
    cut = np.flatnonzero(np.isin(layout.sequence, layout.sequence[layout.number > 0]))
    if not len(cut):
        return start, {}
    # matrix[j, i, k]: from state i before piece k to state j at its end, up to a factor
    matrix = np.repeat(np.eye(states)[:, :, None], len(cut), axis=2)
    for step in range(int(layout.length[cut[0]])):
        on = int(np.searchsorted(-layout.length[cut], -step, side="left"))
        part = matrix[:, :, :on] if step == 0 else (move.T @ matrix[:, :, :on].reshape(states, -1)).reshape(states, states, on)
        part = part * emission[:, None, layout.steps[step] + cut[:on]]
        matrix[:, :, :on] = part / part[:, 0].sum(axis=0)
    names = list(zip(layout.sequence[cut].tolist(), layout.number[cut].tolist(), strict=True))
    transfer = {name: matrix[:, :, k] for k, name in enumerate(names)}
    at = dict(zip(names, cut.tolist(), strict=True))
    for sequence, number in sorted(names):
        if number:
            end = transfer[sequence, number - 1] @ start[:, at[sequence, number - 1]]
            start[:, at[sequence, number]] = (end / end.sum()) @ move
    return start, transfer


def forward(layout: Layout, emission: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
    """State probabilities given the tokens so far, and the probability of each token given those before it.

    ``emission`` (states by tokens in step order) holds each token's probability in each state. The
    logarithms of the second result add up to that of the probability of each whole sequence.
    """
    state, transfer = _starts(layout, emission, first, move)
    alpha, scale, turn = np.empty_like(emission), np.empty(emission.shape[1]), np.ascontiguousarray(move.T)
    for step in range(len(layout.steps) - 1):
        low, high = layout.steps[step], layout.steps[step + 1]
        state = state[:, :high - low] if step == 0 else turn @ state[:, :high - low]
        state = state * emission[:, low:high]
        total = state.sum(axis=0)
        state /= total
        alpha[:, low:high], scale[low:high] = state, total
    return alpha, scale, transfer


def expected_counts(layout: Layout, emission: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts: states of each token (in step order), first states, moves between states, and token probabilities."""
    alpha, scale, transfer = forward(layout, emission, first, move)
    beta, last = np.empty_like(alpha), layout.last()
    beta[:, last] = 1.0
    at = {name: p for p, name in enumerate(zip(layout.sequence.tolist(), layout.number.tolist(), strict=True))} if transfer else {}
    for sequence, number in sorted(transfer, reverse=True):
        if (sequence, number + 1) in transfer:
            end, after = last[at[sequence, number]], last[at[sequence, number + 1]]
            value = move @ (beta[:, after] @ transfer[sequence, number + 1])
            beta[:, end] = value / (alpha[:, end] @ value)
    seen = emission / scale
    moves = np.zeros_like(move)
    for step in range(len(layout.steps) - 2, 0, -1):
        low, high, before = layout.steps[step], layout.steps[step + 1], layout.steps[step - 1]
        part = seen[:, low:high] * beta[:, low:high]
        moves += alpha[:, before:before + high - low] @ part.T
        beta[:, before:before + high - low] = move @ part
    for sequence, number in transfer:  # moves from one piece to the next
        if number:
            head = at[sequence, number]
            moves += np.outer(alpha[:, last[at[sequence, number - 1]]], seen[:, head] * beta[:, head])
    states = alpha * beta
    return states, states[:, np.flatnonzero(layout.number == 0)].sum(axis=1), moves * move, scale
