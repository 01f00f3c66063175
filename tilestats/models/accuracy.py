"""Model error metrics on held-out data."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Accuracy:
    """Errors of a model and its naive baseline, in log speed. Both are ``None`` if there are no rows to evaluate."""

    n_rows: int
    model_error: float | None
    baseline_error: float | None

    def __str__(self) -> str:
        if not self.n_rows:
            return "no rows to test on"
        return f"{self.model_error:.4f} against the baseline's {self.baseline_error:.4f} on {self.n_rows} rows"
