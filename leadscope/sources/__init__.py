"""Declared source schemas, canonical scans, and the de-duplications every report relies on."""
