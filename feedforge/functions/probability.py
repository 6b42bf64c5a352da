"""SQL expressions that convert logits to probabilities and compute losses."""

# Reported losses clip probabilities to [eps, 1 - eps] so that one row can't dominate the mean.
CLIP_EPSILON = 1e-7


def sigmoid(logit: str) -> str:
    """Return SQL for the sigmoid. Extreme logits saturate to exactly 0 or 1, never NaN."""
    return f"1 / (1 + exp(-({logit})))"


def log_loss(probability: str = "probability", label: str = "label") -> str:
    true_class_prob = f"IF({label} = 1, {probability}, 1 - {probability})"
    return (
        f"-ln(least(greatest({true_class_prob}, {CLIP_EPSILON}D), 1 - {CLIP_EPSILON}D))"
    )
