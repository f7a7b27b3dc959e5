"""Analytics on the hold history: hold shares, wait times, circulation and floating stock."""
