"""Column expressions: typing exported text, flags, labels and text cleaning."""
