{staged_feed}
