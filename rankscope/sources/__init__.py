"""Table readers and writers, and the conforming of raw chart deliveries."""
