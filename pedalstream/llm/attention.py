"""A small causal self-attention model in numpy: training and scoring of token sequences.

A sequence is cut into blocks.  Every token attends to the tokens before it in its
own block and the whole block before; so the context windows of neighbouring blocks
overlap, and every token is predicted once.

Classes of tokens lie in groups.  The model first predicts the group and then the
member, so that many classes cost little more than a few.
"""

from __future__ import annotations

import numpy as np

BLOCK = 16
WIDTH = 32
HIDDEN = 32

Weights = dict[str, np.ndarray]


def new_weights(frequencies: np.ndarray, seed: int = 0) -> Weights:
    """Weights that predict every class by its frequency (groups x members), whatever came before."""
    draw = np.random.default_rng(seed)
    groups, members = frequencies.shape

    def normal(*shape: int, scale: float) -> np.ndarray:
        return draw.normal(0, scale, shape).astype(np.float32)

    total = frequencies.sum(axis=1)
    return {
        "embedding": normal(groups * members, WIDTH, scale=0.3),
        "query": normal(WIDTH, WIDTH, scale=WIDTH**-0.5),
        "key": normal(WIDTH, WIDTH, scale=WIDTH**-0.5),
        "value": normal(WIDTH, WIDTH, scale=WIDTH**-0.5),
        "distance": np.zeros(2 * BLOCK, np.float32),
        "hidden": normal(WIDTH, HIDDEN, scale=WIDTH**-0.5),
        "hidden_bias": np.zeros(HIDDEN, np.float32),
        "back": normal(HIDDEN, WIDTH, scale=0.1 * HIDDEN**-0.5),
        "group": np.zeros((WIDTH, groups), np.float32),
        "follows": np.tile(np.log(total / total.sum()).astype(np.float32), (groups * members, 1)),
        "member": np.zeros((groups, WIDTH, members), np.float32),
        "member_bias": np.log(frequencies / total[:, None]).astype(np.float32),
    }


# How far each of a block's tokens is from each token of the window, and which of them come later.
DISTANCE = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)[None, :]
LATER = np.where(DISTANCE < 0, np.float32(-200), np.float32(0))


def softmax(values: np.ndarray) -> np.ndarray:
    """Shares of the values along the last axis, computed in place."""
    np.exp(np.minimum(values, 60, out=values), out=values)
    values /= (values @ np.ones(values.shape[-1], values.dtype))[..., None]
    return values


def attend(weights: Weights, before: np.ndarray, own: np.ndarray) -> dict[str, np.ndarray]:
    """States of every token of the blocks ``own`` (blocks x BLOCK), which follow the blocks ``before``."""
    table = weights["embedding"]
    window = np.concatenate([before, own], axis=1)
    query = np.take(table @ weights["query"] * np.float32(WIDTH**-0.5), own, axis=0)
    key, value = (np.take(table @ weights[name], window, axis=0) for name in ("key", "value"))
    share = query @ key.transpose(0, 2, 1)
    share += weights["distance"][np.maximum(DISTANCE, 0)] + LATER
    softmax(share)
    seen = (share @ value).reshape(-1, WIDTH)
    seen += np.take(table, own.ravel(), axis=0)
    active = seen @ weights["hidden"]
    active += weights["hidden_bias"]
    np.maximum(active, 0, out=active)
    state = active @ weights["back"]
    state += seen
    return {"window": window, "query": query, "key": key, "value": value, "share": share, "seen": seen, "active": active, "state": state}


def grouped(target: np.ndarray, members: int) -> list[tuple[int, np.ndarray]]:
    """The groups of the targets, and where each occurs."""
    group = target // members
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    return [(int(group[at[0]]), at) for at in np.split(order, cuts)] if len(order) else []


def group_shares(weights: Weights, state: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For every token, the chance of each group for the next one."""
    values = state @ weights["group"]
    values += np.take(weights["follows"], own.ravel(), axis=0)
    return softmax(values)


def states(weights: Weights, before: np.ndarray, own: np.ndarray, step: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """States and group chances of all blocks, a few at a time so that they stay in the processor's cache."""
    table = weights["embedding"]
    query = np.hstack([table @ weights["query"] * np.float32(WIDTH**-0.5), table])
    seen = np.hstack([table @ weights["key"], table @ weights["value"]])
    bias = np.exp(weights["distance"][np.maximum(DISTANCE, 0)] + LATER)
    ones = np.ones(2 * BLOCK, table.dtype)
    state = np.empty((own.size, WIDTH), table.dtype)
    groups = np.empty((own.size, weights["group"].shape[1]), table.dtype)
    for start in range(0, len(own), step):
        tokens = own[start : start + step]
        window = np.take(seen, np.concatenate([before[start : start + step], tokens], axis=1), axis=0)
        asked = np.take(query, tokens, axis=0)
        share = asked[..., :WIDTH] @ window[..., :WIDTH].transpose(0, 2, 1)
        np.exp(np.minimum(share, 60, out=share), out=share)
        share *= bias
        value = share @ window[..., WIDTH:]
        value /= (share @ ones)[..., None]
        value += asked[..., WIDTH:]
        value = value.reshape(-1, WIDTH)
        active = value @ weights["hidden"]
        active += weights["hidden_bias"]
        value += np.maximum(active, 0, out=active) @ weights["back"]
        at = slice(start * BLOCK, start * BLOCK + tokens.size)
        state[at], groups[at] = value, group_shares(weights, value, tokens)
    return state, groups


def chances(weights: Weights, before: np.ndarray, own: np.ndarray, target: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """For every token: log chance of the next one, ``target``, and of any class in the groups below ``first``."""
    (state, groups), target = states(weights, before, own), target.ravel()
    members = weights["member"].shape[2]
    found = groups[np.arange(len(target)), target // members]
    for group, at in grouped(target, members):
        share = softmax(np.take(state, at, axis=0) @ weights["member"][group] + weights["member_bias"][group])
        found[at] *= share[np.arange(len(at)), target[at] % members]
    return np.log(np.maximum(found, 1e-30)), np.log(np.clip(groups @ (np.arange(groups.shape[1]) < first).astype(groups.dtype), 1e-30, 1))


def gradients(weights: Weights, before: np.ndarray, own: np.ndarray, target: np.ndarray) -> tuple[float, Weights]:
    """Mean loss (nats a token) and its gradients, for ``target``, the class after every token."""
    now = attend(weights, before, own)
    target, count = target.ravel(), target.size
    classes, members = len(weights["embedding"]), weights["member"].shape[2]
    groups = group_shares(weights, now["state"], own)
    at_target = np.arange(count), target // members
    loss = -np.log(np.maximum(groups[at_target], 1e-30)).sum()
    groups[at_target] -= 1
    groups /= count
    found = {"group": now["state"].T @ groups, "follows": by_class(groups, own, classes)}
    found |= {name: np.zeros_like(weights[name]) for name in ("member", "member_bias")}
    state = groups @ weights["group"].T
    for group, at in grouped(target, members):
        own_state, place = now["state"][at], (np.arange(len(at)), target[at] % members)
        share = softmax(own_state @ weights["member"][group] + weights["member_bias"][group])
        loss -= np.log(np.maximum(share[place], 1e-30)).sum()
        share[place] -= 1
        share /= count
        found["member"][group], found["member_bias"][group] = own_state.T @ share, share.sum(axis=0)
        state[at] += share @ weights["member"][group].T
    active = (state @ weights["back"].T) * (now["active"] > 0)
    found |= {"back": now["active"].T @ state, "hidden": now["seen"].T @ active, "hidden_bias": active.sum(axis=0)}
    seen = (state + active @ weights["hidden"].T).reshape(*own.shape, WIDTH)

    share = seen @ now["value"].transpose(0, 2, 1)
    value = now["share"].transpose(0, 2, 1) @ seen
    share = now["share"] * (share - (share * now["share"]).sum(axis=2, keepdims=True))
    found["distance"] = np.bincount(np.maximum(DISTANCE, 0).ravel(), share.sum(axis=0).ravel(), 2 * BLOCK).astype(np.float32)
    query, key = share @ now["key"] * np.float32(WIDTH**-0.5), share.transpose(0, 2, 1) @ now["query"]

    table = weights["embedding"]
    by_query, by_key, by_value = by_class(query, own, classes), by_class(key, now["window"], classes), by_class(value, now["window"], classes)
    found |= {"query": table.T @ by_query, "key": table.T @ by_key, "value": table.T @ by_value}
    found["embedding"] = (
        by_class(seen, own, classes) + by_query @ weights["query"].T + by_key @ weights["key"].T + by_value @ weights["value"].T
    )
    return float(loss) / count, found


def by_class(values: np.ndarray, of: np.ndarray, classes: int) -> np.ndarray:
    """Sums of the vectors ``values`` for each class of ``of``."""
    of = of.ravel()
    order = np.argsort(of, kind="stable")
    ordered = of[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    total = np.zeros((classes, values.shape[-1]), np.float32)
    total[ordered[first]] = np.add.reduceat(values.reshape(len(of), -1)[order], first, axis=0)
    return total


class Adam:
    """Adam steps on a copy of the weights."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self.weights = {name: value.copy() for name, value in weights.items()}
        self.mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self.square = {name: np.zeros_like(value) for name, value in weights.items()}
        self.rate, self.steps = rate, 0

    def step(self, found: Weights) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for name, slope in found.items():
            self.mean[name] += 0.1 * (slope - self.mean[name])
            self.square[name] += 0.01 * (slope * slope - self.square[name])
            self.weights[name] -= np.float32(scale) * self.mean[name] / (np.sqrt(self.square[name]) + np.float32(1e-8))
