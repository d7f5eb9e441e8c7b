"""VAE and conditional GAN training objectives for ``models.training``."""

from dataclasses import dataclass

import numpy as np

from crashcast.models.blocks import Arrays
from crashcast.models.network import sigmoid
from crashcast.models.objectives import DenseLayerStack

MAX_LOG_VARIANCE = 10.0


@dataclass(frozen=True)
class Variational:
    """A variational autoencoder (Kingma and Welling, 2014) for standardized inputs ``x``.

    The encoder outputs the latent means followed by the latent log-variances. ``noise`` is the assumed
    standard deviation of an input around its reconstruction.
    """

    encoder: DenseLayerStack
    decoder: DenseLayerStack
    noise: float = 0.3

    @classmethod
    def of(cls, n_features: int, hidden: int, latent: int) -> "Variational":
        """Build a VAE whose encoder and decoder each have one hidden layer."""
        return cls(
            DenseLayerStack((n_features, hidden, 2 * latent), name="encoder"),
            DenseLayerStack((latent, hidden, n_features), name="decoder"),
        )

    def initial(self, rng: np.random.Generator) -> Arrays:
        return {**self.encoder.initial(rng), **self.decoder.initial(rng)}

    def gradients(
        self, params: Arrays, batch: Arrays, rng: np.random.Generator
    ) -> tuple[Arrays, np.ndarray]:
        inputs = batch["x"]
        encoded, encoder_tape = self.encoder.forward(params, inputs, rng)
        mean, log_variance = np.split(encoded, 2, axis=1)
        variance = np.exp(log_variance.clip(-MAX_LOG_VARIANCE, MAX_LOG_VARIANCE))
        latent_noise = np.sqrt(variance) * rng.standard_normal(mean.shape, np.float32)
        decoded, decoder_tape = self.decoder.forward(params, mean + latent_noise, rng)

        errors = (decoded - inputs) / self.noise
        loss = ((errors**2).sum() + (mean**2 + variance - log_variance - 1).sum()) / 2
        decoder_grads, delta = self.decoder.backward(
            params, decoder_tape, errors / (self.noise * len(inputs))
        )
        delta = np.hstack(
            [
                delta + mean / len(inputs),
                (delta * latent_noise + (variance - 1) / len(inputs)) / 2,
            ]
        )
        encoder_grads, _ = self.encoder.backward(params, encoder_tape, delta)
        return {**encoder_grads, **decoder_grads}, np.array([loss, 0])


@dataclass(frozen=True)
class Adversarial:
    """A conditional generative adversarial network (Goodfellow et al., 2014; Mirza and Osindero, 2014).

    Inputs ``x`` are in [0, 1] and come with a one-hot ``condition``, which is appended to the inputs of both
    networks. The metrics are the loss and correct prediction count of the discriminator (``critic``). Gaussian
    instance noise with standard deviation ``blur`` is added to both real and generated samples so that the
    discriminator cannot separate them by fine detail alone.
    """

    generator: DenseLayerStack
    critic: DenseLayerStack
    noise_width: int
    blur: float = 0.1

    @classmethod
    def of(
        cls, n_features: int, n_conditions: int, hidden: int, noise_width: int
    ) -> "Adversarial":
        """Build a GAN whose generator and discriminator each have one hidden layer."""
        generator = DenseLayerStack(
            (noise_width + n_conditions, hidden, n_features), name="generator"
        )
        return cls(
            generator,
            DenseLayerStack((n_features + n_conditions, hidden, 1), name="critic"),
            noise_width,
        )

    def initial(self, rng: np.random.Generator) -> Arrays:
        return {**self.generator.initial(rng), **self.critic.initial(rng)}

    def seeds(self, noise: np.ndarray, condition: np.ndarray) -> np.ndarray:
        """Build the generator inputs, scaling the condition to about the same norm as the noise vector."""
        return np.hstack([noise, condition * self.noise_width**0.5])

    def gradients(
        self, params: Arrays, batch: Arrays, rng: np.random.Generator
    ) -> tuple[Arrays, np.ndarray]:
        real, condition = batch["x"], batch["condition"]
        n_rows, n_features = real.shape
        generator_inputs = self.seeds(
            rng.standard_normal((n_rows, self.noise_width), np.float32), condition
        )
        generator_logits, generator_tape = self.generator.forward(
            params, generator_inputs, rng
        )
        fake = sigmoid(generator_logits)

        noisy_samples = (
            np.vstack([real, fake])
            - 0.5
            + self.blur * rng.standard_normal((2 * n_rows, n_features), np.float32)
        )
        critic_logits, critic_tape = self.critic.forward(
            params, np.hstack([noisy_samples, np.vstack([condition] * 2)]), rng
        )
        is_real = (np.arange(2 * n_rows) < n_rows)[:, None]
        prob_real = sigmoid(critic_logits)
        critic_grads, _ = self.critic.backward(
            params, critic_tape, (prob_real - is_real) / (2 * n_rows)
        )
        _, delta = self.critic.backward(params, critic_tape, (prob_real - 1) / n_rows)
        generator_grads, _ = self.generator.backward(
            params, generator_tape, delta[n_rows:, :n_features] * fake * (1 - fake)
        )

        loss = np.logaddexp(0, np.where(is_real, -critic_logits, critic_logits)).sum()
        return {**generator_grads, **critic_grads}, np.array(
            [loss, np.count_nonzero((critic_logits > 0) == is_real)]
        ) / 2
