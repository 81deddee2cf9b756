"""Column expressions: text cleaning, date shapes, reply decoding, scores and UTC time helpers."""
