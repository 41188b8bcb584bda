"""Mine errors that match no rule for patterns that can inform new rules."""
