"""The model's feature layout and the encoders that apply it."""
