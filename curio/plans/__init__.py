"""End-to-end jobs: each reads a catalogue folder and composes operators."""
