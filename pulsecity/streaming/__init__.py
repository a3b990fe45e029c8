"""Structured Streaming jobs: landed tables read as streams and merged per micro-batch."""
