"""Define, build, refresh and reconcile the seven published data marts."""
