"""Models trained on the silver layer. Those with a ``cutoff`` train only on earlier purchases."""
