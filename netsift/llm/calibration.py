"""Class probabilities and their temperature."""

from __future__ import annotations

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that gives held-out labels their highest likelihood."""
    rows = np.arange(len(labels))
    choices = np.geomspace(0.25, 8, 61)
    losses = [-np.log(softmax(logits / t)[rows, labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])
