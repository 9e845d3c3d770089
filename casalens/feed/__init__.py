"""Process the portal's change data capture (CDC) feed, where each row is the full new state of one listing."""
