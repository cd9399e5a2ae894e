"""Product rankings, demand spikes, dormancy and availability."""
