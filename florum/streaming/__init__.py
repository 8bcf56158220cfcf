"""Structured Streaming versions of the upload parser and the field-sample scorer."""
