"""Read validated inputs and publish results atomically, so readers never see partial writes."""
