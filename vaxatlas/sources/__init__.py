"""Inputs and outputs: table readers, positional text parsing and validation,
delivered text files, versioned tables and views, CSV export, per-file feed
loads and the folders jobs write to."""
