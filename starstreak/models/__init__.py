"""Fitted and learned models of images, spectra, the atmosphere and the logbook."""
