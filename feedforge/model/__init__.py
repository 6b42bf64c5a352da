"""The joint linear and neural engagement classifier: storage, scoring and training."""
