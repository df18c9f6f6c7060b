"""A small gradient-boosted tree learner for one group's rows, in NumPy.

It runs inside Spark tasks: Spark shuffles each key's
rows to one task, and this module fits that key's models.  Groups are one
key's daily rows, so their size is bounded by the calendar, not by the data.

The learner follows Chen and Guestrin, *XGBoost* (KDD 2016), for logistic
loss with class weights: gradients ``g = w (p - y)``, hessians
``h = w p (1 - p)``, L1 soft-thresholding ``T(G)`` and L2 ``lambda``; a node
scores ``T(G)^2 / (H + lambda)``, a leaf is ``-eta T(G) / (H + lambda)``,
and a split needs both children to carry ``H >= min_child_weight``.
Features are cut at fixed points, the same for every group size; ties between equally
good splits go to the lower feature, then the lower threshold, so results
do not depend on row order.

Many settings are fitted at once: all arrays carry a leading settings axis,
and one matrix product per tree level sums the gradients beyond every cut for every
setting.  Rows with weight 0 do not shape the trees but are routed through
them, which is how held-out rows are scored.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

NODE_COLUMNS = ["tree", "node", "feature", "threshold", "left", "right", "value", "gain", "cover"]

# Where features may be cut: rain in inches below 10, temperatures in degrees Fahrenheit
# outside that range.
CUTS = np.array([*range(-40, 0, 8), 0, .01, .02, .05, .1, .15, .2, .25, .3, .4, .5, .6, .75, 1, 1.25, 1.5, 2, 2.5,
                 3, 4, 5, 7, *range(12, 128, 4)], dtype=float)
TOGETHER = 80  # settings fitted at a time, which bounds the memory of their arrays


def make_cuts(values: np.ndarray) -> np.ndarray:
    """Cut points of one feature: the points of ``CUTS`` that its values lie on both sides of.

    They do not depend on how many rows there are or how the values are spread.
    """
    v = values[~np.isnan(values)]
    return CUTS[(CUTS >= v.min()) & (CUTS < v.max())] if len(v) else CUTS[:0]


def to_bins(X: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Bin index per value: the number of cut points below it (``x <= cut[b]`` is bin ``<= b``)."""
    return np.stack([np.searchsorted(c, X[:, f], side="left") for f, c in enumerate(cuts)],
                    axis=1).astype(np.int64)


def _soft(G: np.ndarray, alpha) -> np.ndarray:
    return np.sign(G) * np.maximum(np.abs(G) - alpha, 0.0)


def _score(G, H, alpha, lam):
    t = np.maximum(np.abs(G) - alpha, 0.0)
    return t * t / np.maximum(H + lam, 1e-300)


def logloss(ones: np.ndarray, count: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """Mean log loss of margins (settings x rows), p clipped to [1e-15, 1 - 1e-15], where each
    row stands for ``count`` labels of which ``ones`` are 1."""
    p = np.clip(1.0 / (1.0 + np.exp(-margin)), 1e-15, 1 - 1e-15)
    return -(ones * np.log(p) + (count - ones) * np.log(1 - p)).sum(axis=-1) / count.sum(axis=-1)


def alike(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``bins`` in order, and which of them each row is."""
    member = np.zeros(len(bins), dtype=np.int64)
    for column in bins.T:
        _, first, member = np.unique(member * (int(column.max(initial=0)) + 1) + column,
                                     return_index=True, return_inverse=True)
    return bins[first], member


def boost(Xb: np.ndarray, y: np.ndarray, w: np.ndarray, params: pd.DataFrame,
          cuts: list[np.ndarray] | None = None, record: tuple[int, ...] = (),
          eval_mask: np.ndarray | None = None, keep_trees: bool = False):
    """Fit one boosted model per row of ``params`` on binned features ``Xb``.

    ``params`` has ``n_trees, max_depth, min_child_weight, learning_rate,
    l2, l1``.  ``w`` and ``eval_mask`` hold one value per row, or a line of them per setting, so
    that models on different parts of the rows are fitted together.

    Rows whose features fall into the same bins reach the same leaf of every tree, so
    they are fitted as one row with their summed weight and their weighted share of
    ones: the trees are the same, and the work is bounded by the bins in use.
    Settings of the same depth and much the same minimum child weight are processed together,
    and only cuts that can leave that weight on both sides tell rows apart.  The longest come first,
    so each tree only touches the settings that still grow trees; results come back in the caller's order.

    Returns ``(margin, losses, trees)``: final margins (settings x rows); for
    each tree count in ``record``, the mean log loss per setting over the rows of
    ``eval_mask`` (default: all); and, with ``keep_trees``, a node table per setting.
    """
    w = np.atleast_2d(w).astype(float)
    judged = np.atleast_2d(np.ones(len(y)) if eval_mask is None else eval_mask).astype(float)
    margin = np.zeros((len(params), len(y)))
    losses = {k: np.full(len(params), np.nan) for k in record}
    trees = [None] * len(params) if keep_trees else None
    depth, n_trees, mcw = (params[c].to_numpy() for c in ["max_depth", "n_trees", "min_child_weight"])
    order = np.lexsort([mcw, depth])
    for level in np.unique(depth):
        same = order[depth[order] == level]
        for part in np.split(same, range(TOGETHER, len(same), TOGETHER)):
            part = part[np.argsort(-n_trees[part], kind="stable")]
            useful = useful_cuts(Xb, w if len(w) == 1 else w[part], mcw[part].min())
            bins, member = alike(to_bins(Xb, useful))
            of_part = lambda lines: lines if len(lines) == 1 else lines[part]
            add = lambda lines: np.stack([np.bincount(member, line, len(bins)) for line in of_part(lines)])
            # rows without weight come last, where the sums of gradients leave them out
            last = np.argsort(~(add(w) > 0).any(0), kind="stable")
            bins, member = bins[last], np.argsort(last)[member]
            weight = add(w)
            rows = [add(w * y) / np.where(weight > 0, weight, 1.0), weight, add(judged * y), add(judged)]
            points = cuts and [c[u] for c, u in zip(cuts, useful)]
            reached, found, nodes = _boost(bins, *rows, params.iloc[part], points, record, keep_trees)
            margin[part] = reached[:, member]
            for k, loss in found.items():
                losses[k][part[:len(loss)]] = loss
            for i, table in zip(part, nodes):
                trees[i] = table
    return margin, losses, trees


def useful_cuts(Xb: np.ndarray, w: np.ndarray, min_child_weight: float) -> list[np.ndarray]:
    """Per feature, the cuts that can leave ``min_child_weight`` on both sides in any tree.

    A row's hessian is at most a quarter of its weight, so the others never split a node.
    """
    useful = []
    for column in Xb.T:
        below = np.cumsum([np.bincount(column, line) for line in w], axis=1)
        least = np.minimum(below, below[:, -1:] - below)[:, :-1].max(0)
        useful.append(np.flatnonzero(least >= 4 * min_child_weight * (1 - 1e-9)))
    return useful


def _boost(Xb: np.ndarray, y: np.ndarray, w: np.ndarray, ones: np.ndarray, count: np.ndarray, params: pd.DataFrame,
           cuts: list[np.ndarray] | None, record: tuple[int, ...], keep_trees: bool):
    """``boost`` for settings of one depth, longest first, on distinct rows.

    Only nodes heavy enough for two children are searched for a split: one matrix product sums the
    gradients beyond every cut for all of them.  A node that is not split hands its rows and its
    value to its left child, so each row finds its leaf's value at the level where growth ends.
    """
    n, F = Xb.shape
    depth = int(params["max_depth"].iloc[0])
    n_trees = params["n_trees"].to_numpy(np.int64)
    mcw, eta, lam, alpha = (params[c].to_numpy(float) for c in ["min_child_weight", "learning_rate", "l2", "l1"])
    # the cuts, lower features and thresholds first, and the rows beyond each; none are beyond the last
    places = np.array([(f, b) for f in range(F) for b in range(Xb[:, f].max(initial=0))] + [(0, -1)])
    beyond = Xb.T[places[:, 0]] > places[:, 1:]
    beyond[-1] = False
    weighty = int((w > 0).any(0).sum())  # the first rows; the others have no gradients
    summed = np.ascontiguousarray(beyond.T[:weighty], dtype=float)
    # Gradients are rounded to whole multiples of a tiny unit, so that their sums are exact in any
    # order and equally good splits tie exactly.
    unit = np.broadcast_to(np.ldexp(1.0, np.frexp(w.sum(-1))[1] - 50), len(params))
    w, y = w[:, :weighty] / unit[:len(w), None], y[:, :weighty]
    mcw, lam, alpha = mcw / unit, lam / unit, alpha / unit
    leaf = lambda s, total: -eta[s] * _soft(total[:, 0], alpha[s]) / (total[:, 1] + lam[s])
    margin = np.zeros((len(params), n))
    losses = {}
    # cut (-1: leaf, -2: no node), value, gain and cover per tree, setting and node
    kept = np.full((4, int(n_trees[0]), len(params), (2 << depth) - 1), -2.0) if keep_trees else None
    for t in range(int(n_trees[0])):
        C = int((n_trees > t).sum())
        p = 1.0 / (1.0 + np.exp(-margin[:C, :weighty]))
        gradients = np.empty((C, 2, weighty))  # and hessians
        np.rint(w[:C] * (p - y[:C]), out=gradients[:, 0])
        np.rint(w[:C] * (p * (1.0 - p)), out=gradients[:, 1])
        # setting, number within the level and summed gradients of the newest nodes
        s, k, total = np.arange(C), np.zeros(C, dtype=np.int64), gradients.sum(-1)
        above = s  # their places among the nodes of the level before
        cell = np.zeros((C, n), dtype=np.uint8 if depth <= 8 else np.int64)
        value = leaf(s, total)[:, None]
        if keep_trees:
            kept[:, t, s, 0] = -np.ones(C), value[:, 0], np.zeros(C), total[:, 1] * unit[s]
        for level in range(depth):
            heavy = total[:, 1] >= 2 * mcw[s]
            if not heavy.any():
                break
            s, k, total, above = s[heavy], k[heavy], total[heavy], above[heavy]
            inside = cell[s] == k[:, None]
            twin = np.flatnonzero(np.diff(above) == 0) + 1  # what its parent has and the node before it has not
            first = np.delete(np.arange(len(s)), twin)
            part = gradients[s[first]]
            if level:
                part *= inside[first, None, :weighty]
            right = np.empty((len(s), 2, len(beyond)))
            right[first] = (part.reshape(-1, weighty) @ summed).reshape(len(first), 2, -1)
            if len(twin):
                right[twin] = parents[above[twin]] - right[twin - 1]
            parents = right
            sides = np.stack([total[:, :, None] - right, right])  # of each cut
            a, l = alpha[s, None], lam[s, None]
            gain = _score(sides[:, :, 0], sides[:, :, 1], a, l).sum(0) - _score(total[:, :1], total[:, 1:], a, l)
            gain[sides[:, :, 1].min(0) < mcw[s, None]] = -np.inf
            cut, best = gain.argmax(-1), gain.max(-1)
            split = np.flatnonzero(best > 0)
            if not len(split):
                break
            s, k, cut = s[split], k[split], cut[split]
            goes_right = inside[split] & beyond[cut]
            cell *= 2
            for number in range(1 << level):  # a setting has one node of each number
                own = k == number
                cell[s[own]] += goes_right[own]
            total = sides[:, split, :, cut].reshape(-1, 2)
            if keep_trees:
                node = (1 << level) - 1 + k
                kept[0, t, s, node], kept[2, t, s, node] = cut, 0.5 * best[split] * unit[s]
            above = np.repeat(split, 2)
            s, k = np.repeat(s, 2), np.repeat(2 * k, 2) + np.arange(2 * len(k)) % 2
            value = np.repeat(value, 2, axis=1)
            value[s, k] = leaf(s, total)
            if keep_trees:
                kept[:, t, s, (2 << level) - 1 + k] = -np.ones(len(s)), value[s, k], np.zeros(len(s)), total[:, 1] * unit[s]
        margin[:C] += value.ravel()[cell + value.shape[1] * np.arange(C)[:, None]]
        if (t + 1) in record:
            losses[t + 1] = logloss(ones[:C], count[:C], margin[:C])
    return margin, losses, [_node_table(kept[:, :, c], places, cuts) for c in range(len(params))] if keep_trees else []


def _node_table(kept: np.ndarray, places: np.ndarray, cuts: list[np.ndarray]) -> pd.DataFrame:
    """Nodes of one model by tree and number; the children of node k are 2k + 1 and 2k + 2."""
    tree, node = np.nonzero(kept[0] > -2)
    cut, value, gain, cover = kept[:, tree, node]
    inner = cut >= 0
    at = np.array([cuts[f][b] if b >= 0 else np.nan for f, b in places])
    cut = cut.astype(np.int64)
    return pd.DataFrame(dict(zip(NODE_COLUMNS, [
        tree, node, np.where(inner, places[cut, 0], -1), np.where(inner, at[cut], np.nan),
        np.where(inner, 2 * node + 1, -1), np.where(inner, 2 * node + 2, -1),
        np.where(inner, 0.0, value), np.where(inner, gain, 0.0), cover])))


def tree_arrays(nodes: pd.DataFrame):
    """Dense per-tree node arrays (trees x node ids) for fast routing."""
    T = int(nodes["tree"].max()) + 1
    M = int(nodes["node"].max()) + 1
    feat = np.full((T, M), -1, dtype=np.int64)
    thr = np.zeros((T, M))
    val = np.zeros((T, M))
    cov = np.zeros((T, M))
    t = nodes["tree"].to_numpy(np.int64)
    k = nodes["node"].to_numpy(np.int64)
    feat[t, k] = nodes["feature"].to_numpy(np.int64)
    thr[t, k] = np.nan_to_num(nodes["threshold"].to_numpy(float))
    val[t, k] = nodes["value"].to_numpy(float)
    cov[t, k] = nodes["cover"].to_numpy(float)
    return feat, thr, val, cov


def predict_margin(nodes: pd.DataFrame, X: np.ndarray, base: float = 0.0) -> np.ndarray:
    """Sum of leaf values reached by each row (``x <= threshold`` goes left)."""
    if len(nodes) == 0:
        return np.full(len(X), base)
    feat, thr, val, _ = tree_arrays(nodes)
    missing = (1 << feat.shape[1].bit_length()) - 1 - feat.shape[1]  # nodes up to the end of the last level
    feat, thr, val = (np.pad(a, ((0, 0), (0, missing)), constant_values=v) for a, v in ((feat, -1), (thr, 0), (val, 0)))
    # Trees share most of their thresholds, so each is compared with the rows once.  The last
    # entry, for leaves, sends no row to the right.
    splits, which = np.unique(np.stack([feat[feat >= 0], thr[feat >= 0]]), axis=1, return_inverse=True)
    beyond = np.zeros((splits.shape[1] + 1, len(X)), dtype=bool)
    for row, f, at in zip(beyond, splits[0].astype(np.int64), splits[1]):
        row[:] = ~(X[:, f] <= at)
    split = np.full(feat.shape, splits.shape[1])
    split[feat >= 0] = which.ravel()
    value, first, L = val[:, :1], 0, 1  # of the nodes of a level; a leaf hands its value to its left child
    node = np.zeros((len(feat), len(X)), dtype=np.uint8)
    while (feat[:, first:first + L] >= 0).any():
        goes_right = np.zeros(node.shape, dtype=bool)
        for k in range(L):
            goes_right |= beyond[split[:, first + k]] & (node == k)
        inner = feat[:, first:first + L] >= 0
        first, L = 2 * first + 1, 2 * L
        value = np.where(np.repeat(inner, 2, axis=1), val[:, first:first + L], np.repeat(value, 2, axis=1))
        node = 2 * node + goes_right
    return base + np.take_along_axis(value, node.astype(np.int64), 1).sum(0)


def shapley_values(nodes: pd.DataFrame, X: np.ndarray, base: float = 0.0):
    """Exact Shapley values of each feature for each row, in log-odds.

    The value of a feature subset is the tree ensemble's expected output when
    only those features are known, other splits being averaged by their
    training cover (the path-dependent expectation).  With few features all
    subsets are enumerated, once for rows between the same thresholds.  Returns ``(phi, expected)``: rows x features and
    the expected output, with ``phi.sum(1) + expected`` equal to the margin.
    """
    n, F = X.shape
    if len(nodes) == 0:
        return np.zeros((n, F)), base
    feat, thr, val, cov = tree_arrays(nodes)
    points = [np.unique(thr[feat == f]) for f in range(F)]
    bins, member = alike(to_bins(X, points))
    # Walk down all trees at once.  Per node and feature: the bins that lead to it, and the share
    # of training cover that went its way at the splits on that feature.
    tree, node = np.arange(len(feat)), np.zeros(len(feat), dtype=np.int64)
    low, high = np.zeros((len(feat), F), dtype=np.int64), np.tile([len(p) for p in points], (len(feat), 1))
    share = np.ones((len(feat), F))
    leaves = []
    while len(tree):
        f = feat[tree, node]
        leaves.append([a[f < 0] for a in (val[tree, node], low, high, share)])
        tree, node, low, high, share, f = (a[f >= 0] for a in (tree, node, low, high, share, f))
        at, k = np.arange(len(f)), np.zeros(len(f), dtype=np.int64)
        for i in range(F):
            k[f == i] = np.searchsorted(points[i], thr[tree, node][f == i])
        left, right = cov[tree, 2 * node + 1], cov[tree, 2 * node + 2]
        total = np.where(left + right > 0, left + right, 1.0)
        low, high, share = (np.concatenate([a, a]) for a in (low, high, share))
        high[at, f] = np.minimum(high[at, f], k)
        low[at + len(f), f] = np.maximum(low[at + len(f), f], k + 1)
        share[at, f] *= left / total
        share[at + len(f), f] *= right / total
        tree, node = np.concatenate([tree, tree]), np.concatenate([2 * node + 1, 2 * node + 2])
    value, low, high, share = (np.concatenate(a) for a in zip(*leaves))
    # A leaf's value for known features S is the product over features of "leads here" for those
    # in S and of the share for the others.  Expanding it in the differences of the two gives one
    # term per set of features, which these divide evenly.
    gap = []
    for f in range(F):
        b = np.arange(len(points[f]) + 1)[:, None]
        gap.append((((b >= low[:, f]) & (b <= high[:, f])) - share[:, f])[bins[:, f]])
    phi = np.zeros((len(bins), F))
    product = {}
    for r in range(1, F + 1):
        for S in itertools.combinations(range(F), r):
            product[S] = gap[S[0]] if r == 1 else product[S[:-1]] * gap[S[-1]]
            others = [f for f in range(F) if f not in S]
            phi[:, S] += (product[S] @ (value * share[:, others].prod(1)) / r)[:, None]
    return phi[member], float((value * share.prod(1)).sum()) + base
