"""Where results live: the raw table store and per-run scratch folders."""
