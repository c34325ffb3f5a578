"""DataFrame-to-DataFrame operators over postings; they compose with ``DataFrame.transform``."""
