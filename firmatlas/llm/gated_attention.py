"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Only bags have labels. A hidden layer encodes each instance, gated attention weights the instances within a bag, and
a logistic unit scores their weighted sum. Bags are passed as one matrix of instances plus an array of offsets: each
bag's start, then the final end. Bags must not be empty.
"""

from dataclasses import dataclass

import numpy as np

from firmatlas.llm.batches import lengths_to_offsets, concat_ranges

_N_HIDDEN, _N_ATTENTION = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.004
_WEIGHT_DECAY = 0.001
_ADAM_BETAS = 0.9, 0.999
# Prevents a feature that is nearly constant in training from being amplified when it varies at inference time.
_MIN_SCALE = 0.05


@dataclass
class GatedAttention:
    """Gated attention model: the ``weights`` by name, and the ``center`` and ``scale`` that standardise instances."""

    center: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        seed: int = 0,
    ) -> "GatedAttention":
        """Minimise bag-level log loss with Adam. If either class is missing, predict the smoothed label mean."""
        rng = np.random.default_rng(seed)
        n_features = instances.shape[1]
        n_positive = labels.sum()

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape).astype(instances.dtype)

        weights = {
            "encoder": init_weights(n_features, _N_HIDDEN),
            "encoder_bias": np.zeros(_N_HIDDEN, instances.dtype),
            "content": init_weights(_N_HIDDEN, _N_ATTENTION),
            "gate": init_weights(_N_HIDDEN, _N_ATTENTION),
            "attention": init_weights(_N_ATTENTION),
            "output": np.zeros(_N_HIDDEN, instances.dtype),
            "output_bias": np.log(
                [(n_positive + 1) / (len(labels) - n_positive + 1)]
            ).astype(instances.dtype),
        }
        if not 0 < n_positive < len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        model = cls(
            instances.mean(axis=0),
            np.maximum(instances.std(axis=0), _MIN_SCALE),
            weights,
        )
        moments = [
            {name: np.zeros_like(weight) for name, weight in weights.items()}
            for _ in _ADAM_BETAS
        ]
        bag_sizes = np.diff(offsets)
        for step in range(1, n_steps + 1):
            bag_idx = rng.integers(len(labels), size=_BAGS_PER_STEP)
            batch = (
                instances[concat_ranges(offsets[bag_idx], bag_sizes[bag_idx])],
                lengths_to_offsets(bag_sizes[bag_idx]),
                labels[bag_idx],
            )
            for name, gradient in model.gradients(*batch).items():
                gradient = gradient + _WEIGHT_DECAY * weights[name] * (
                    not name.endswith("bias")
                )
                for moment, beta, sample in zip(
                    moments, _ADAM_BETAS, (gradient, gradient**2)
                ):
                    moment[name] += (1 - beta) * (sample - moment[name])
                m_hat, v_hat = (
                    moment[name] / (1 - beta**step)
                    for moment, beta in zip(moments, _ADAM_BETAS)
                )
                weights[name] -= (
                    _LEARNING_RATE
                    * (1 - (step - 1) / n_steps)
                    * m_hat
                    / (np.sqrt(v_hat) + 1e-8)
                )
        return model

    def predict(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1, and each instance's attention weight within its bag."""
        *_, attention, _, probabilities = self._forward(instances, offsets)
        return probabilities, attention

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight."""
        inputs, hidden, content, gate, attention, pooled, probabilities = self._forward(
            instances, offsets
        )
        weights = self.weights
        bag_sizes = np.diff(offsets)
        d_logit = ((probabilities - labels) / len(labels)).astype(inputs.dtype)
        d_pooled = np.repeat(np.outer(d_logit, weights["output"]), bag_sizes, axis=0)
        d_scores = attention * (
            (hidden - np.repeat(pooled, bag_sizes, axis=0)) * d_pooled
        ).sum(axis=1)
        d_product = np.outer(d_scores, weights["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_hidden = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_hidden *= hidden > 0
        return {
            "encoder": inputs.T @ d_hidden,
            "encoder_bias": d_hidden.sum(axis=0),
            "content": hidden.T @ d_content,
            "gate": hidden.T @ d_gate,
            "attention": d_scores @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        bag_starts = offsets[:-1]
        bag_sizes = np.diff(offsets)
        inputs = (instances - self.center) / self.scale
        hidden = np.maximum(inputs @ weights["encoder"] + weights["encoder_bias"], 0)
        content = np.tanh(hidden @ weights["content"])
        gate = _sigmoid(hidden @ weights["gate"])
        scores = (content * gate) @ weights["attention"]
        attention = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, bag_starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, bag_starts)
        probabilities = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return inputs, hidden, content, gate, attention, pooled, probabilities


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
