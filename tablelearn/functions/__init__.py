"""Column expressions: array arithmetic, activations and aggregate builders."""
