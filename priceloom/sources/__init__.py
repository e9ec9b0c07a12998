"""Reading inputs, publishing outputs and materializing intermediate results on shared storage."""
