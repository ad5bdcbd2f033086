"""The autoencoder that encodes scaled features as a low-dimensional behavioural embedding."""
