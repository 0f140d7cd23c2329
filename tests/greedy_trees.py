"""A brute-force reference tree learner that evaluates every split on unbinned feature values."""

import numpy as np


def grow_reference_tree(
    x,
    neg_gradients,
    weights,
    train_mask,
    depth=99,
    max_leaves=10**6,
    l1=0,
    l2=0,
    max_delta_step=np.inf,
    min_samples_leaf=1,
    min_child_weight=0,
    min_samples_split=2,
):
    """Grow a tree best-first on the training rows.

    Return the prediction for every row and the total gain of each feature.
    """

    def leaf_value(node_mask):
        total = neg_gradients[node_mask & train_mask].sum()
        return np.clip(
            np.sign(total)
            * max(abs(total) - l1, 0)
            / (weights[node_mask & train_mask].sum() + l2),
            -max_delta_step,
            max_delta_step,
        )

    def loss(node_mask):
        value = leaf_value(node_mask)
        node_train_mask = node_mask & train_mask
        return (
            (weights[node_train_mask].sum() + l2) * value**2
            - 2 * neg_gradients[node_train_mask].sum() * value
            + 2 * l1 * abs(value)
        )

    def find_best_split(node_mask, node_depth):
        candidates = [(1e-9, None, None)]
        if node_depth < depth and (node_mask & train_mask).sum() >= min_samples_split:
            for feature, values in enumerate(x.T):
                for threshold in np.unique(values[node_mask & train_mask])[:-1]:
                    children = node_mask & (values <= threshold), node_mask & (
                        values > threshold
                    )
                    if all(
                        (child & train_mask).sum() >= min_samples_leaf
                        and weights[child & train_mask].sum() >= min_child_weight
                        for child in children
                    ):
                        candidates.append(
                            (
                                loss(node_mask) - sum(map(loss, children)),
                                feature,
                                children,
                            )
                        )
        return (
            *max(candidates, key=lambda candidate: candidate[0]),
            node_mask,
            node_depth,
        )

    frontier = [find_best_split(np.ones(len(x), bool), 0)]
    gains = np.zeros(x.shape[1])
    while len(frontier) < max_leaves:
        frontier.sort(key=lambda leaf: leaf[0])
        gain, feature, children, _, node_depth = frontier[-1]
        if children is None:
            break
        gains[feature] += gain
        frontier[-1:] = [find_best_split(child, node_depth + 1) for child in children]
    return (
        sum(leaf_value(node_mask) * node_mask for *_, node_mask, _ in frontier),
        gains,
    )


def make_synthetic_data(num_rows=600, seed=10):
    """Generate a dataset with five features, three of which are informative.

    The features have low cardinality so that binning is lossless.
    """
    rng = np.random.default_rng(seed)
    x = rng.integers(-3, 5, size=(num_rows, 5)).astype(float)
    x[:, 2] *= rng.random(num_rows) < 0.5
    amount = 2 * x[:, 0] + x[:, 1] * (x[:, 2] > 0) + rng.normal(size=num_rows)
    columns = {f"x{i}": values for i, values in enumerate(x.T)}
    event = (amount + 3 * rng.normal(size=num_rows) > 5).astype(int)
    return x, {
        "id": np.arange(num_rows),
        "fold": np.arange(num_rows) % 3,
        "amount": amount,
        "event": event,
        **columns,
    }


FEATURES = [f"x{i}" for i in range(5)]
