"""Logistic mixing of bit predictors, each with the byte counts of its own context.

A byte is coded bit by bit.  For every context, the counts of the bytes that
began with the same bits give a chance for the next bit.  The chances are
mixed on the logistic scale with weights that a gate picks, and the result is
refined by how often such predictions came true.

A node is a 64-bit number: predictor, context bytes, and the bits seen so far
after a leading 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: How many bytes before the coded one the predictors may see.
REACH = 3
#: Which of these bytes each predictor sees, as a mask with the last byte lowest; the longest stands last.
CONTEXTS = [0x0000FF, 0x00FFFF, 0xFFFFFF]
LONGEST = len(CONTEXTS) - 1
N_INPUTS = len(CONTEXTS) + 1
N_GATES = 8 * 6
N_LEVELS = 33
PRIOR = 0.4
GRAMS_AT_ONCE = 1 << 16
RATE, BATCH, PASSES = 4.0, 4096, 3
LIMIT = 8.0


def node_keys(grams: np.ndarray, predictors=range(len(CONTEXTS))) -> np.ndarray:
    """For grams of ``REACH`` + 1 bytes, the nodes on the way to the last byte: grams x predictors x 9."""
    grams = grams.astype(np.uint64)
    bits = (grams & np.uint64(255)) | np.uint64(256)
    steps = np.stack([bits >> np.uint64(8 - k) for k in range(9)], 1)
    out = np.empty((len(grams), len(predictors), 9), np.uint64)
    for k, p in enumerate(predictors):
        context = (grams >> np.uint64(8)) & np.uint64(CONTEXTS[p])
        out[:, k] = (np.uint64(p << 56) | context << np.uint64(9))[:, None] | steps
    return out


def tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key; the keys come out sorted."""
    keys, number = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(number, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def node_counts(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of distinct sorted grams, sorted, with the sums of their counts.

    One predictor and some grams at a time, to bound memory.  A predictor's number
    leads its nodes, so the whole stays sorted.
    """
    every = []
    for p in range(len(CONTEXTS)):
        cuts = [slice(k, k + GRAMS_AT_ONCE) for k in range(0, len(grams), GRAMS_AT_ONCE)]
        every.append(tally([tally([(node_keys(grams[c], [p]).ravel(), np.repeat(counts[c], 9))]) for c in cuts]))
    return np.concatenate([k for k, _ in every]), np.concatenate([n for _, n in every])


def grams_of_nodes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grams among sorted nodes (whole bytes of the longest context), and their places."""
    at = np.flatnonzero((keys >> np.uint64(56) == LONGEST) & (keys & np.uint64(511) >= 256))
    return ((keys[at] >> np.uint64(9)) & np.uint64((1 << 8 * REACH) - 1)) << np.uint64(8) | keys[at] & np.uint64(255), at


@dataclass
class Mixer:
    """Weights for each gate, and for each gate and level of prediction how often the bit was 1."""

    weights: np.ndarray
    hits: np.ndarray
    seen: np.ndarray

    @classmethod
    def fresh(cls) -> Mixer:
        weights = np.full((N_GATES, N_INPUTS), 0.3)
        weights[:, -1] = 0
        return cls(weights, np.zeros((N_GATES, N_LEVELS)), np.zeros((N_GATES, N_LEVELS)))


def inputs(grams: np.ndarray, keys: np.ndarray, totals: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretched chances (grams x 8 x inputs), gates and true bits.

    ``own`` occurrences are taken out of all counts, so that in learning a gram
    isn't predicted from itself.
    """
    counts = np.maximum(totals[np.searchsorted(keys, node_keys(grams))] - own, 0).astype(float)
    bits = (grams[:, None] >> np.arange(7, -1, -1).astype(np.uint64)) & np.uint64(1) == 1
    right = (counts[:, :, 1:] + PRIOR) / (counts[:, :, :-1] + 2 * PRIOR)
    stretched = np.log(right / (1 - np.minimum(right, 1 - 1e-9)))
    signed = np.where(bits[:, None, :], stretched, -stretched).clip(-LIMIT, LIMIT)
    x = np.concatenate([signed.transpose(0, 2, 1), np.full((len(grams), 8, 1), 0.3)], 2)
    known = np.minimum(np.log2(counts[:, LONGEST, :-1] + 1) / 2, 5).astype(np.int64)
    return x, known * 8 + np.arange(8), bits


def mix(mixer: Mixer, x: np.ndarray, gates: np.ndarray) -> np.ndarray:
    """The mixed prediction on the logistic scale."""
    return (mixer.weights[gates] * x).sum(-1).clip(-LIMIT, LIMIT)


def level_of(mixed: np.ndarray) -> np.ndarray:
    return np.rint((mixed + LIMIT) * (N_LEVELS - 1) / (2 * LIMIT)).astype(np.int64)


def learn(grams: np.ndarray, counts: np.ndarray, keys: np.ndarray, totals: np.ndarray) -> Mixer:
    """Go through the grams in small batches, predicting each before learning from it."""
    mixer = Mixer.fresh()
    order = np.random.default_rng(len(grams)).permutation(len(grams))
    for n_pass in range(PASSES):
        for start in range(0, len(order), BATCH):
            own = order[start:start + BATCH]
            x, gates, bits = inputs(grams[own], keys, totals, 1)
            mixed = mix(mixer, x, gates)
            weight = np.repeat(counts[own].astype(float)[:, None], 8, 1)
            flat, level = gates.ravel(), level_of(mixed).ravel()
            if n_pass == PASSES - 1:
                np.add.at(mixer.hits, (flat, level), (weight * bits).ravel())
                np.add.at(mixer.seen, (flat, level), weight.ravel())
            error = weight * (bits - 1 / (1 + np.exp(-mixed)))
            total = np.bincount(flat, weight.ravel(), N_GATES)
            for k in range(N_INPUTS):
                step = np.bincount(flat, (error * x[:, :, k]).ravel(), N_GATES)
                mixer.weights[:, k] += RATE / (1 + n_pass) * step / np.maximum(total, 1) / 4
    return mixer


def log_chances(mixer: Mixer, grams: np.ndarray, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each gram the natural logarithm of the chance of its last byte after those before."""
    out = np.empty(len(grams))
    for start in range(0, len(grams), 2 * BATCH):
        part = slice(start, start + 2 * BATCH)
        x, gates, bits = inputs(grams[part], keys, totals, 0)
        mixed = mix(mixer, x, gates)
        chance = 1 / (1 + np.exp(-mixed))
        level = level_of(mixed)
        refined = (mixer.hits[gates, level] + 50 * chance) / (mixer.seen[gates, level] + 50)
        chance = ((chance + refined) / 2).clip(1e-4, 1 - 1e-4)
        out[part] = np.log(np.where(bits, chance, 1 - chance)).sum(1)
    return out
