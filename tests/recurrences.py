"""EMA, RSI and MACD bar by bar, as their definitions read: what the blocked sums must equal."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from tidewater.operators.indicators import IndicatorSpec


@dataclass
class Ema:
    length: int
    count: int = 0
    total: float = 0.0
    value: float | None = None

    def update(self, x: float) -> float | None:
        self.count += 1
        if self.count < self.length:
            self.total += x
            return None
        if self.count == self.length:
            self.total += x
            self.value = self.total / self.length
        else:
            self.value = self.value + (x - self.value) * (2.0 / (self.length + 1))
        return self.value


@dataclass
class Rsi:
    length: int
    count: int = 0
    prev: float | None = None
    gain: float = 0.0
    loss: float = 0.0

    def update(self, x: float) -> float | None:
        self.count += 1
        if self.prev is not None:
            d = x - self.prev
            k = 1.0 - 1.0 / self.length
            self.gain = max(d, 0.0) + k * self.gain
            self.loss = max(-d, 0.0) + k * self.loss
        self.prev = x
        if self.count <= self.length:
            return None
        total = self.gain + self.loss
        return None if total == 0 else 100.0 * self.gain / total


@dataclass
class Macd:
    fast: int = 12
    slow: int = 26
    signal: int = 9
    fast_ema: Ema = field(init=False)
    slow_ema: Ema = field(init=False)
    signal_ema: Ema = field(init=False)

    def __post_init__(self):
        self.fast_ema, self.slow_ema, self.signal_ema = Ema(self.fast), Ema(self.slow), Ema(self.signal)

    def update(self, x: float) -> tuple[float | None, float | None, float | None]:
        f, s = self.fast_ema.update(x), self.slow_ema.update(x)
        if f is None or s is None:
            return None, None, None
        line = f - s
        sig = self.signal_ema.update(line)
        hist = None if sig is None else line - sig
        return line, hist, sig


class IndicatorState:
    """All indicators of one series."""

    def __init__(self, spec: IndicatorSpec):
        self.spec = spec
        self.emas = [Ema(n) for n in spec.ema_lengths]
        self.rsi = Rsi(spec.rsi_length) if spec.rsi_length else None
        self.macd = Macd(*spec.macd) if spec.macd else None

    def update(self, x: float) -> list[float | None]:
        out = [e.update(x) for e in self.emas]
        if self.rsi:
            out.append(self.rsi.update(x))
        if self.macd:
            out.extend(self.macd.update(x))
        return out


def indicator_values(closes: Sequence[float], spec: IndicatorSpec) -> list[list[float | None]]:
    """Indicator rows for a series of closes in time order."""
    state = IndicatorState(spec)
    return [state.update(float(x)) for x in closes]
