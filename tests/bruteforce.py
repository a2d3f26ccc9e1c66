"""Plain-Python versions of the queries, written from their definitions, for checking the Spark jobs.

They read the Parquet tables with pyarrow and loop over rows; they are meant
for the small test tables only.
"""

from __future__ import annotations

import hashlib
import json
import math
import re

import pyarrow.parquet as pq

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"
_WORD = re.compile(f"[^{re.escape(WS)}]+")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def words(text: str) -> list[str]:
    return _WORD.findall(text)


def H(s: str) -> int:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def _reject_constant(name):
    raise ValueError(name)


def check_conv(cell):
    """None if the cell is a valid conversation, else the reason."""
    if cell is None:
        return "not_json", None
    try:
        doc = json.loads(cell, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, list):
        return "not_array", None
    out = []
    for t in doc:
        if not isinstance(t, dict) or not isinstance(t.get("role"), str) or not isinstance(t.get("content"), str):
            return "bad_turn", None
        out.append((t["role"], t["content"]))
    return None, out


def decode(row):
    """(bad_column, reason, decoded dict or None) for one raw row."""
    dec = {}
    for col in ("prompt", "chosen", "rejected"):
        reason, conv = check_conv(row[col])
        if reason:
            return col, reason, None
        dec[col] = conv
    if row["score_delta"] is None:
        return "score_delta", "null_score", None
    return None, None, dec


def source_of(shard: str) -> str:
    return shard.split("_shard_")[0]


def kept(score, threshold=0.0):
    return score is not None and not math.isnan(score) and score > threshold


def load_pairs(tables_dir, source=None, test_split=0.05, seed=42, threshold=0.0):
    out = []
    for r in rows(tables_dir, "trajectories"):
        if source and not r["shard"].startswith(source):
            continue
        _, reason, dec = decode(r)
        if reason or not kept(r["score_delta"], threshold):
            continue
        key = hashlib.md5(f"{seed}:{r['pair_id']}".encode()).hexdigest()
        out.append(dict(r, **dec, source=source_of(r["shard"]), order_key=key))
    out.sort(key=lambda x: (x["order_key"], x["crawled_at"]))
    k = math.ceil(len(out) * test_split)
    for i, r in enumerate(out):
        r["split"] = "test" if i < k else "train"
    return out


def quartiles(values):
    v = sorted(values)
    n = len(v)
    return dict(n=n, min=v[0], p25=v[n // 4], p50=v[n // 2], p75=v[3 * n // 4], max=v[-1], mean=sum(v) / n)


def approx_tokens(conv):
    return sum(len(c) for _, c in conv) // 4


def branch(side, prompt):
    return side[len(prompt):]


# ---------------------------------------------------------------------------
# Per-query expectations: each returns a list of row tuples in the query's column order.
# ---------------------------------------------------------------------------


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo is not None else ts


def _conv_t(conv):
    return tuple(conv)


def q_scan_shards(d):
    return [(r["pair_id"], r["shard"], source_of(r["shard"]), r["thread_id"], r["prompt"], r["chosen"], r["rejected"],
             r["score_delta"], naive(r["crawled_at"])) for r in rows(d, "trajectories")]


def q_scan_source(d, source="reddit"):
    return [(r["pair_id"], r["shard"], r["thread_id"], r["prompt"], r["chosen"], r["rejected"], r["score_delta"],
             naive(r["crawled_at"])) for r in rows(d, "trajectories") if not source or r["shard"].startswith(source)]


def q_shard_counts(d):
    by = {}
    for r in rows(d, "trajectories"):
        by.setdefault(r["shard"], []).append(r["pair_id"])
    return [(s, source_of(s), len(ids), len(set(ids)), len(by)) for s, ids in by.items()]


def valid_rows(d):
    out = []
    for r in rows(d, "trajectories"):
        _, reason, dec = decode(r)
        if not reason:
            out.append(dict(r, **dec, source=source_of(r["shard"])))
    return out


def q_parse_pairs(d):
    return [(r["pair_id"], r["source"], r["thread_id"], _conv_t(r["prompt"]), _conv_t(r["chosen"]),
             _conv_t(r["rejected"]), r["score_delta"], naive(r["crawled_at"])) for r in valid_rows(d)]


def q_filter_score_delta(d, t=0.0):
    return [(r["pair_id"], naive(r["crawled_at"]), r["score_delta"]) for r in valid_rows(d) if kept(r["score_delta"], t)]


def q_filter_stats(d, t=0.0):
    raw = rows(d, "trajectories")
    inv = sum(1 for r in raw if decode(r)[1])
    k = sum(1 for r in valid_rows(d) if kept(r["score_delta"], t))
    return [(len(raw), inv, k, len(raw) - inv - k, t)]


def q_split_counts(d):
    c = {}
    for r in load_pairs(d):
        c[r["split"]] = c.get(r["split"], 0) + 1
    return list(c.items())


def q_score_threshold_sweep(d, ts=(-1, 0, 1, 2, 5, 10, 20, 50)):
    v = valid_rows(d)
    out = []
    for t in ts:
        k = sum(1 for r in v if kept(r["score_delta"], t))
        out.append((float(t), k, k / len(v) if v else 0.0, math.ceil(k * 0.05)))
    return out


def q_upsert_latest_pairs(d):
    by = {}
    for r in valid_rows(d):
        by.setdefault(r["pair_id"], []).append(r)
    out = []
    for pid, rs in by.items():
        top = max(rs, key=lambda r: r["crawled_at"])
        out.append((pid, top["source"], top["thread_id"], _conv_t(top["prompt"]), _conv_t(top["chosen"]),
                    _conv_t(top["rejected"]), top["score_delta"], naive(top["crawled_at"]),
                    len({r["crawled_at"] for r in rs})))
    return out


def latest_pairs(d):
    return {r[0]: dict(prompt=list(r[3]), chosen=list(r[4])) for r in q_upsert_latest_pairs(d)}


def q_pair_versions(d):
    by = {}
    for r in rows(d, "trajectories"):
        by.setdefault(r["pair_id"], []).append(r)
    out = []
    for pid, rs in by.items():
        times = {r["crawled_at"] for r in rs}
        if len(times) < 2:
            continue
        first = min(rs, key=lambda r: r["crawled_at"])
        last = max(rs, key=lambda r: r["crawled_at"])
        out.append((pid, len(times), len(rs), naive(first["crawled_at"]), naive(last["crawled_at"]),
                    first["score_delta"], last["score_delta"]))
    return out


def q_head_rows(d, n=500):
    test = [r for r in load_pairs(d) if r["split"] == "test"][:n]
    return [(i + 1, r["pair_id"], r["order_key"], naive(r["crawled_at"])) for i, r in enumerate(test)]


def _key(r):
    return (r["pair_id"], naive(r["crawled_at"]), r["split"])


def q_branch_turns(d):
    return [(*_key(r), _conv_t(branch(r["chosen"], r["prompt"])), _conv_t(branch(r["rejected"], r["prompt"])))
            for r in load_pairs(d)]


def first_assistant(turns):
    for t in turns:
        if t[0] == "assistant":
            return t
    return None


def q_first_turn_pairs(d):
    out = []
    for r in load_pairs(d):
        c = first_assistant(branch(r["chosen"], r["prompt"]))
        j = first_assistant(branch(r["rejected"], r["prompt"]))
        if c and j:
            out.append((*_key(r), tuple(r["prompt"] + [c]), tuple(r["prompt"] + [j])))
    return out


def last_assistant(conv):
    found = [c for role, c in conv if role == "assistant"]
    return found[-1] if found else ""


def q_last_assistant_text(d):
    return [(*_key(r), last_assistant(r["chosen"])) for r in load_pairs(d)]


def q_human_corpus(d):
    return [(*_key(r), r["order_key"], last_assistant(r["chosen"])) for r in load_pairs(d) if last_assistant(r["chosen"]) != ""]


def chosen_start(prompt, chosen, n=200):
    return chosen[len(prompt)][1][:n] if len(chosen) > len(prompt) else ""


def q_chosen_start(d):
    return [(*_key(r), chosen_start(r["prompt"], r["chosen"])) for r in load_pairs(d)]


def q_turn_counts(d):
    return [(*_key(r), len(r["prompt"]), len(r["chosen"]), len(r["rejected"])) for r in load_pairs(d)]


def q_approx_tokens(d):
    return [(*_key(r), approx_tokens(r["prompt"]), approx_tokens(r["chosen"]), approx_tokens(r["rejected"]))
            for r in load_pairs(d)]


def render(conv, open_header=False):
    text = "".join(f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in conv)
    return text + ("<|im_start|>assistant\n" if open_header else "")


def q_render_chat(d):
    return [(*_key(r), render(r["prompt"], True), render(r["chosen"]), render(r["rejected"])) for r in load_pairs(d)]


def unique_gens(d):
    seen = {}
    for g in rows(d, "generations"):
        seen.setdefault(g["gen_id"], g)
    return list(seen.values())


def q_append_reply(d):
    latest = latest_pairs(d)
    return [(g["gen_id"], g["run_id"], g["pair_id"], g["sample_idx"],
             tuple(latest[g["pair_id"]]["prompt"] + [("assistant", g["text"])]))
            for g in unique_gens(d) if g["text"] is not None and g["pair_id"] in latest]


def q_distribution(d):
    out = []
    lp = load_pairs(d)
    for split in ("train", "test"):
        vals = [approx_tokens(r["chosen"]) for r in lp if r["split"] == split]
        if vals:
            q = quartiles(vals)
            out.append((split, q["n"], q["min"], q["p25"], q["p50"], q["p75"], q["max"], q["mean"]))
    return out


def q_preview_pairs(d, show=2):
    out = []
    lp = load_pairs(d)
    for split in ("test", "train"):
        sub = [r for r in lp if r["split"] == split][:show]
        for i, r in enumerate(sub):
            cb, rb = branch(r["chosen"], r["prompt"]), branch(r["rejected"], r["prompt"])
            out.append((split, i + 1, r["pair_id"], tuple((ro, c[:120]) for ro, c in r["prompt"][:3]),
                        max(0, len(r["prompt"]) - 3), len(cb), (cb[0][0], cb[0][1][:120]) if cb else None,
                        len(rb), (rb[0][0], rb[0][1][:120]) if rb else None))
    return out


def q_dry_run_summary(d):
    out = []
    lp = load_pairs(d)
    for split in ("train", "test"):
        sub = [r for r in lp if r["split"] == split]
        if sub:
            f = sub[0]
            out.append((split, len(sub), len(f["prompt"]), len(f["chosen"]), len(f["rejected"]),
                        f["prompt"][0][1][:120] if f["prompt"] else ""))
    return out


def q_over_length_pairs(d, m=2048):
    out = []
    lp = load_pairs(d)
    for split in ("train", "test"):
        sub = [r for r in lp if r["split"] == split]
        if sub:
            c = sum(approx_tokens(r["chosen"]) > m for r in sub)
            j = sum(approx_tokens(r["rejected"]) > m for r in sub)
            e = sum(approx_tokens(r["chosen"]) > m or approx_tokens(r["rejected"]) > m for r in sub)
            out.append((split, len(sub), c, j, e, e / len(sub)))
    return out


def q_top_threads(d, k=10):
    lp = load_pairs(d)
    by = {}
    for r in lp:
        a = by.setdefault(r["thread_id"], [0, 0])
        a[0] += 1
        a[1] += r["split"] == "test"
    top = sorted(by.items(), key=lambda kv: (-kv[1][0], kv[0].encode()))[:k]
    return [(i + 1, t, a[0], a[1], a[0] / len(lp)) for i, (t, a) in enumerate(top)]


def q_source_mix(d):
    by = {}
    for r in load_pairs(d):
        by.setdefault((r["source"], r["split"]), []).append(r["score_delta"])
    return [(s, sp, len(v), sum(v) / len(v), max(v)) for (s, sp), v in by.items()]


def q_split_prompt_leakage(d):
    by = {}
    for r in load_pairs(d):
        a = by.setdefault(tuple(r["prompt"]), [0, 0, set()])
        a[0 if r["split"] == "train" else 1] += 1
        a[2].add(r["thread_id"])
    return [(p, a[0], a[1], len(a[2])) for p, a in by.items() if a[0] and a[1]]


def q_pair_shape_audit(d):
    out = []
    lp = load_pairs(d)
    std = {"system", "user", "assistant"}
    for split in ("train", "test"):
        sub = [r for r in lp if r["split"] == split]
        if not sub:
            continue
        er = sum(len(branch(r["rejected"], r["prompt"])) == 0 for r in sub)
        cn = sum(not branch(r["chosen"], r["prompt"]) or branch(r["chosen"], r["prompt"])[0][0] != "assistant" for r in sub)
        fu = sum(bool(first_assistant(branch(r["chosen"], r["prompt"])) and first_assistant(branch(r["rejected"], r["prompt"])))
                 for r in sub)
        odd = sum(any(t[0] not in std for t in r["prompt"] + r["chosen"] + r["rejected"]) for r in sub)
        out.append((split, len(sub), er, cn, fu, odd))
    return out


def q_generation_length_profile(d):
    by = {}
    for g in unique_gens(d):
        if g["text"] is not None:
            by.setdefault((g["run_id"], g["kind"]), []).append(len(words(g["text"])))
    out = []
    for (run, kind), v in by.items():
        q = quartiles(v)
        out.append((run, kind, q["n"], sum(x == 0 for x in v), q["min"], q["p25"], q["p50"], q["p75"], q["max"], q["mean"]))
    return out


def q_prepare_sft_splits(d):
    return [(r["pair_id"], r["split"], tuple(r["prompt"] + branch(r["chosen"], r["prompt"]))) for r in load_pairs(d)]


def q_prepare_preference_splits(d):
    return [(r["pair_id"], r["split"], tuple(r["prompt"]), tuple(r["chosen"]), tuple(r["rejected"])) for r in load_pairs(d)]


# -- stand-in inference ---------------------------------------------------------------


def token_ids(text, max_length=4096):
    return [H(w) % 1000 for w in words(text)][:max_length]


def lm_logprobs(ids, model="policy"):
    return [-(1 + H(f"{model}:{ids[i - 1]}:{ids[i]}") % 64) / 8 for i in range(1, len(ids))]


def reward(text):
    return (H(text) % 33 - 16) / 4


def q_tokenize_truncate(d):
    out = []
    for r in load_pairs(d):
        for side in ("chosen", "rejected"):
            ids = token_ids(render(r[side]))
            out.append((r["pair_id"], naive(r["crawled_at"]), side, tuple(ids), len(ids)))
    return out


def q_token_logprobs(d):
    return [(p, c, s, "policy", ids, tuple(lm_logprobs(list(ids)))) for p, c, s, ids, _ in q_tokenize_truncate(d)]


def q_reward_scores(d):
    return [(r["pair_id"], naive(r["crawled_at"]), side, reward(render(r[side])))
            for r in load_pairs(d) for side in ("chosen", "rejected")]


def generate(prompt, pair_id, idx, seed=42):
    ws = words(prompt[-1][1]) if prompt else []
    if not ws:
        return ""
    start = H(f"{seed}:{pair_id}:{idx}") % len(ws)
    return " ".join(ws[start:start + 32])


def test_split(d):
    return [r for r in load_pairs(d) if r["split"] == "test"]


def q_generate_samples(d):
    return [(r["pair_id"], 0, tuple(r["prompt"]), generate(r["prompt"], r["pair_id"], 0),
             chosen_start(r["prompt"], r["chosen"])) for r in test_split(d)]


def q_generate_candidates(d, k=8):
    seen = {}
    for r in test_split(d):
        seen.setdefault(r["pair_id"], r)
    return [(pid, i, generate(r["prompt"], pid, i)) for pid, r in seen.items() for i in range(k)]


def q_classify_texts(d):
    out = []
    for g in unique_gens(d):
        if g["text"] is not None:
            h = H(g["text"])
            out.append((g["gen_id"], "informal" if h % 2 == 0 else "formal", 0.5 + (h % 32) / 64))
    return out


def embed(text):
    v = [0.0] * 16
    for w in words(text):
        v[H(w) % 16] += 1
    return tuple(v)


def q_embed_texts(d):
    out = [("generation", g["gen_id"], embed(g["text"])) for g in unique_gens(d) if g["text"] is not None]
    seen = {}
    for r in test_split(d):
        t = last_assistant(r["chosen"])
        if t != "":
            seen.setdefault(r["pair_id"], t)
    out += [("human", pid, embed(t)) for pid, t in seen.items()]
    return out


def _acc(deltas):
    if not deltas:
        return (0.0, 0.0, 0)
    ok = sum(1 for x in deltas if not math.isnan(x) and x > 0)
    return (ok / len(deltas), sum(deltas) / len(deltas), len(deltas))


def q_reward_accuracy(d):
    return [_acc([reward(render(r["chosen"])) - reward(render(r["rejected"])) for r in test_split(d)])]


def q_first_turn_accuracy(d):
    deltas, skipped = [], 0
    for r in test_split(d):
        c = first_assistant(branch(r["chosen"], r["prompt"]))
        j = first_assistant(branch(r["rejected"], r["prompt"]))
        if c and j:
            deltas.append(reward(render(r["prompt"] + [c])) - reward(render(r["prompt"] + [j])))
        else:
            skipped += 1
    return [(*_acc(deltas), skipped)]


def q_score_generations(d):
    out = []
    for r in test_split(d):
        g = generate(r["prompt"], r["pair_id"], 0)
        c = chosen_start(r["prompt"], r["chosen"])
        sg = reward(render(r["prompt"] + [("assistant", g)]))
        sc = reward(render(r["prompt"] + [("assistant", c)]))
        out.append((r["pair_id"], 0, sg, sc, sg - sc))
    return out


# -- scored sequences and objectives ------------------------------------------------


def used_logprobs(ids, lps, pad=0):
    return [lps[i - 1] if i - 1 < len(lps) else float("nan") for i in range(1, len(ids)) if ids[i] != pad]


def seq_mean(r):
    if r["logprobs"] is None:
        return None
    used = used_logprobs(r["token_ids"], r["logprobs"])
    if not used:
        return float("nan")
    return sum(used) / len(used)


def q_sequence_logprob(d):
    return [(r["score_id"], r["run_id"], r["model_role"], r["pair_id"], r["side"],
             sum(1 for i in r["token_ids"][1:] if i != 0), seq_mean(r)) for r in rows(d, "seq_logprobs")]


def q_logprob_accuracy(d):
    by = {}
    for r in sorted(rows(d, "seq_logprobs"), key=lambda r: r["score_id"]):
        if r["model_role"] == "policy":
            by.setdefault((r["run_id"], r["pair_id"]), {}).setdefault(r["side"], seq_mean(r))
    runs = {}
    for (run, _), sides in by.items():
        if "chosen" in sides and "rejected" in sides:
            c, j = sides["chosen"], sides["rejected"]
            ok = c is not None and j is not None and not math.isnan(c) and not math.isnan(j) and c > j
            a = runs.setdefault(run, [0, 0])
            a[0] += 1
            a[1] += ok
    return [(run, a[0], a[1], a[1] / a[0] if a[0] else 0.0) for run, a in runs.items()]


def _nonpad(ids, lps):
    vals = [None] + list(lps)
    return [(i, vals[p]) for p, i in enumerate(ids) if i != 0]


def completion(c_row, r_row, alpha=None):
    c, r = _nonpad(c_row["token_ids"], c_row["logprobs"]), _nonpad(r_row["token_ids"], r_row["logprobs"])
    lcp = 0
    while lcp < min(len(c), len(r)) and c[lcp][0] == r[lcp][0]:
        lcp += 1
    cb, rb = c[lcp:], r[lcp:]
    cut = min(len(cb), len(rb))
    w = 1.0 if alpha is None else alpha

    def total(b):
        return sum((lp if lp is not None else 0.0) * (w if j >= cut else 1.0) for j, (_, lp) in enumerate(b))

    return len(cb), len(rb), total(cb), total(rb)


def _sides(d):
    by = {}
    for r in sorted(rows(d, "seq_logprobs"), key=lambda r: r["score_id"]):
        if r["logprobs"] is not None:
            by.setdefault((r["run_id"], r["model_role"], r["pair_id"]), {}).setdefault(r["side"], r)
    return {k: v for k, v in by.items() if "chosen" in v and "rejected" in v}


def q_completion_logprob(d, alpha=None):
    return [(*k, *completion(v["chosen"], v["rejected"], alpha)) for k, v in _sides(d).items()]


def loss_of(kind, beta, h):
    x = beta * h
    if kind == "sigmoid":
        return max(-x, 0.0) + math.log1p(math.exp(-abs(x)))
    if kind == "hinge":
        return max(0.0, 1 - x)
    return (h - 1 / (2 * beta)) ** 2


def scored_pairs(d):
    losses = {r["run_id"]: r["loss"] for r in rows(d, "eval_runs") if r["loss"] is not None}
    comp = {}
    for (run, role, pid), v in _sides(d).items():
        if run in losses:
            comp.setdefault((run, pid), {})[role] = completion(v["chosen"], v["rejected"], losses[run]["ld_alpha"])
    out = []
    for (run, pid), roles in comp.items():
        if "policy" in roles and "reference" in roles:
            p, f = roles["policy"], roles["reference"]
            h = (p[2] - f[2]) - (p[3] - f[3])
            out.append(dict(run=run, pid=pid, h=h, loss=losses[run], pcs=p[2], pcl=p[0]))
    return out


def _finite(x):
    return x is not None and math.isfinite(x)


def q_preference_loss(d):
    by = {}
    for s in scored_pairs(d):
        by.setdefault(s["run"], []).append(s)
    out = []
    for run, ss in by.items():
        cfg = ss[0]["loss"]
        fin = [s for s in ss if _finite(s["h"])]
        n = len(fin)
        out.append((run, cfg["loss_type"], cfg["beta"], n, len(ss) - n,
                    sum(loss_of(cfg["loss_type"], cfg["beta"], s["h"]) for s in fin) / n if n else None,
                    sum(cfg["beta"] * s["h"] for s in fin) / n if n else None,
                    sum(s["h"] > 0 for s in fin) / n if n else 0.0))
    return out


def q_mixed_loss(d):
    by = {}
    for s in scored_pairs(d):
        by.setdefault(s["run"], []).append(s)
    out = []
    for run, ss in by.items():
        cfg = ss[0]["loss"]
        a = cfg["rpo_alpha"] or 0.0
        fin = [s for s in ss if _finite(s["h"])]
        vals = [loss_of(cfg["loss_type"], cfg["beta"], s["h"]) + (a * (-s["pcs"] / s["pcl"] if s["pcl"] else 0.0) if a else 0.0)
                for s in fin]
        out.append((run, cfg["rpo_alpha"], len(fin), sum(vals) / len(vals) if vals else None))
    return out


def q_lowest_margin_pairs(d, k=20):
    by = {}
    for s in scored_pairs(d):
        if _finite(s["h"]):
            by.setdefault(s["run"], []).append((s["loss"]["beta"] * s["h"], s["pid"], s["h"]))
    out = []
    for run, v in by.items():
        for i, (m, pid, h) in enumerate(sorted(v)[:k]):
            out.append((run, i + 1, pid, h, m))
    return out


def q_sft_loss(d):
    by = {}
    for r in rows(d, "seq_logprobs"):
        if r["model_role"] == "policy" and r["side"] == "chosen" and r["logprobs"] is not None:
            u = used_logprobs(r["token_ids"], r["logprobs"])
            a = by.setdefault(r["run_id"], [0, 0, 0.0])
            a[0] += 1
            a[1] += len(u)
            a[2] += sum(u)
    return [(run, a[0], a[1], -a[2] / a[1] if a[1] else None) for run, a in by.items()]


# -- generations ----------------------------------------------------------------------


def q_best_of_n(d):
    by = {}
    for g in unique_gens(d):
        if g["kind"] == "candidate" and g["rm_score"] is not None:
            by.setdefault((g["run_id"], g["pair_id"]), []).append(g)
    out = []
    for (run, pid), gs in by.items():
        order = sorted(gs, key=lambda g: (g["sample_idx"], g["gen_id"]))
        order = sorted(order, key=lambda g: -g["rm_score"])  # stable
        b, w = order[0], order[-1]
        out.append((run, pid, len(gs), b["sample_idx"], b["text"], b["rm_score"], w["sample_idx"], w["text"],
                    w["rm_score"], tuple(g["rm_score"] for g in order), b["rm_score"] - w["rm_score"]))
    return out


def q_mean_spread(d):
    spreads = {}
    for r in q_best_of_n(d):
        spreads.setdefault(r[0], []).append(r[-1])
    return [(r["run_id"], r["best_of_n"], len(spreads.get(r["run_id"], [])),
             sum(spreads[r["run_id"]]) / len(spreads[r["run_id"]]) if spreads.get(r["run_id"]) else None)
            for r in rows(d, "eval_runs")]


def informal(label, score):
    return score if "informal" in label.lower() else 1 - score


def q_informality(d):
    run_of = {g["gen_id"]: g["run_id"] for g in unique_gens(d)}
    by = {}
    for p in rows(d, "text_labels"):
        if p["score"] is not None and p["gen_id"] in run_of:
            by.setdefault((run_of[p["gen_id"]], p["classifier"]), []).append(informal(p["label"], p["score"]))
    return [(run, c, len(v), sum(v) / len(v)) for (run, c), v in by.items()]


def q_preview_generations(d):
    latest = latest_pairs(d)
    out = []
    for g in unique_gens(d):
        if g["kind"] == "sample" and g["pair_id"] in latest:
            p = latest[g["pair_id"]]
            out.append((g["gen_id"], g["pair_id"], p["prompt"][-1][1][:150] if p["prompt"] else None,
                        g["text"][:300] if g["text"] is not None else None, chosen_start(p["prompt"], p["chosen"]),
                        g["rm_score"]))
    return out


def texts(d, kind=None):
    return [g for g in unique_gens(d) if g["text"] is not None and (kind is None or g["kind"] == kind)]


def q_word_tokens(d):
    return [(g["gen_id"], tuple(words(g["text"])), len(words(g["text"]))) for g in texts(d)]


def grams(tokens, n):
    return [" ".join(tokens[i:i + n]) for i in range(len(tokens) - n + 1)]


def q_ngrams(d, n=2):
    return [(g["gen_id"], i, gram) for g in texts(d) for i, gram in enumerate(grams(words(g["text"]), n))]


def q_generation_groups(d):
    by = {}
    for g in texts(d, "candidate"):
        by.setdefault((g["run_id"], g["pair_id"]), []).append(g)
    return [(run, pid, len(gs), tuple(g["text"] for g in sorted(gs, key=lambda g: (g["sample_idx"], g["gen_id"]))))
            for (run, pid), gs in by.items()]


def q_distinct_n(d):
    by = {}
    for g in texts(d, "candidate"):
        by.setdefault(g["run_id"], []).append(words(g["text"]))
    out = []
    for run, toks in by.items():
        for n in (1, 2):
            allg = [x for t in toks for x in grams(t, n)]
            out.append((run, n, len(allg), len(set(allg)), len(set(allg)) / len(allg) if allg else 0.0))
    return out


def corpus(d):
    return [t for (_, _, split, _, t) in q_human_corpus(d) if split == "train"]


def q_corpus_ngrams(d, n=8):
    return [(g,) for g in {x for t in corpus(d) for x in grams(words(t), n)}]


def q_training_overlap(d, n=8):
    cset = {x for t in corpus(d) for x in grams(words(t), n)}
    docs = len(corpus(d))
    by = {}
    for g in texts(d, "candidate"):
        by.setdefault(g["run_id"], []).extend(grams(words(g["text"]), n))
    return [(run, n, sum(x in cset for x in gs) / len(gs) if gs else 0.0, len(gs), docs, len(cset))
            for run, gs in by.items()]


def distinct_counts(d, sizes=(1, 2, 3, 4)):
    by = {}
    for g in texts(d, "candidate"):
        by.setdefault(g["run_id"], []).append(words(g["text"]))
    return {(run, n): (sum(len(grams(t, n)) for t in toks), len({x for t in toks for x in grams(t, n)}))
            for run, toks in by.items() for n in sizes}


# -- BLEU -----------------------------------------------------------------------------

_BLEU_RES = [
    (re.compile(r"([\{-\~\[-\` -\&\(-\+\:-\@\/])"), r" \1 "),
    (re.compile(r"([^0-9])([\.,])"), r"\1 \2 "),
    (re.compile(r"([\.,])([^0-9])"), r" \1 \2"),
    (re.compile(r"([0-9])(-)"), r"\1 \2 "),
]


def bleu_tokenize(line):
    line = line.replace("<skipped>", "").replace("-\n", "").replace("\n", " ")
    if "&" in line:
        line = line.replace("&quot;", '"').replace("&amp;", "&").replace("&lt;", "<").replace("&gt;", ">")
    line = f" {line} "
    for pattern, repl in _BLEU_RES:
        line = pattern.sub(repl, line)
    return line.split()


def sentence_bleu(hyp, refs):
    h = bleu_tokenize(hyp)
    rs = [bleu_tokenize(r) for r in refs]
    c = len(h)
    if c == 0:
        return 0.0
    ref_len = min((abs(len(r) - c), len(r)) for r in rs)[1]
    correct, total = [], []
    for n in range(1, 5):
        hg = {}
        for x in grams(h, n):
            hg[x] = hg.get(x, 0) + 1
        limit = {}
        for r in rs:
            rg = {}
            for x in grams(r, n):
                rg[x] = rg.get(x, 0) + 1
            for x, k in rg.items():
                limit[x] = max(limit.get(x, 0), k)
        correct.append(sum(min(k, limit.get(x, 0)) for x, k in hg.items()))
        total.append(max(c - n + 1, 0))
    if correct[0] == 0:
        return 0.0
    smooth, logs, order = 1.0, 0.0, 0
    for n in range(4):
        if total[n] == 0:
            break
        order = n + 1
        if correct[n] == 0:
            smooth *= 2
            p = 100.0 / (smooth * total[n])
        else:
            p = 100.0 * correct[n] / total[n]
        logs += math.log(p)
    bp = 1.0 if c >= ref_len else math.exp(1 - ref_len / c)
    return bp * math.exp(logs / order)


def self_bleu_by_run(d):
    by = {}
    for g in texts(d, "candidate"):
        by.setdefault((g["run_id"], g["pair_id"]), []).append(g["text"])
    scores = {}
    for (run, _), ts in by.items():
        if len(ts) < 2:
            continue
        for i, t in enumerate(ts):
            scores.setdefault(run, []).append(sentence_bleu(t, ts[:i] + ts[i + 1:]))
    return {run: sum(v) / len(v) for run, v in scores.items()}


def q_diversity_report(d):
    dn = {(r[0], r[1]): r[4] for r in q_distinct_n(d)}
    sb = self_bleu_by_run(d)
    groups = {}
    for run, pid, k, _ in q_generation_groups(d):
        groups.setdefault(run, []).append((hashlib.md5(f"42:{pid}".encode()).hexdigest(), k))
    return [(run, dn[(run, 1)], dn[(run, 2)], sb.get(run), len(gs), min(gs)[1]) for run, gs in groups.items()]


# -- reports --------------------------------------------------------------------------


def _leaves(node, path):
    if isinstance(node, bool) or node is None or isinstance(node, str):
        return
    if isinstance(node, (int, float)):
        yield path, float(node)
    elif isinstance(node, dict):
        for k, v in node.items():
            if k != "samples":
                yield from _leaves(v, f"{path}.{k}" if path else k)


def readable(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def q_ingest_reports(d):
    out = []
    for r in rows(d, "eval_reports"):
        doc = readable(r["body"])
        if doc is not None:
            for m, v in _leaves(doc, ""):
                out.append((r["report_id"], r["run_id"], r["path"], naive(r["written_at"]), m, v))
    return out


def latest_metrics(d):
    best = {}
    for r in rows(d, "eval_reports"):
        if r["run_id"] is None or readable(r["body"]) is None:
            continue
        cur = best.get(r["run_id"])
        if cur is None or (r["written_at"], r["report_id"]) > (cur["written_at"], cur["report_id"]):
            best[r["run_id"]] = r
    return {run: dict(_leaves(readable(r["body"]), "")) for run, r in best.items()}


def q_compare_runs(d, baseline, tuned):
    lm = latest_metrics(d)
    b, t = lm.get(baseline, {}), lm.get(tuned, {})
    out = []
    for m in set(b) | set(t):
        bv, tv = b.get(m), t.get(m)
        out.append((m, bv, tv, None if bv is None or tv is None else tv - bv))
    return out


def q_run_leaderboard(d, metric="implicit_reward_accuracy"):
    runs = {r["run_id"]: r for r in rows(d, "eval_runs")}
    vals = [(v[metric], run) for run, v in latest_metrics(d).items() if metric in v and not math.isnan(v[metric])]
    vals.sort(key=lambda x: (-x[0], x[1]))
    return [(i + 1, run, runs.get(run, {}).get("model_name"), runs.get(run, {}).get("checkpoint"), v)
            for i, (v, run) in enumerate(vals)]


def q_report_overwrites(d):
    by = {}
    for r in rows(d, "eval_reports"):
        by.setdefault(r["path"], []).append(r)
    out = []
    for path, rs in by.items():
        if len(rs) < 2:
            continue
        surv = max(rs, key=lambda r: (r["written_at"], r["report_id"]))
        runs = {r["run_id"] for r in rs if r["run_id"] is not None}
        lost = sorted({r["run_id"] for r in rs if r is not surv and r["run_id"] is not None and r["run_id"] != surv["run_id"]})
        out.append((path, len(rs), len(runs), surv["report_id"], tuple(lost)))
    return out


def q_quarantine_bad_rows(d):
    out = []
    for r in rows(d, "trajectories"):
        col, reason, _ = decode(r)
        if reason:
            out.append((r["pair_id"], r["shard"], naive(r["crawled_at"]), col, reason))
    return out


def q_load_pairs(d):
    return [(r["pair_id"], r["source"], r["thread_id"], _conv_t(r["prompt"]), _conv_t(r["chosen"]),
             _conv_t(r["rejected"]), r["score_delta"], naive(r["crawled_at"]), r["split"], r["order_key"])
            for r in load_pairs(d)]


def q_split_pairs(d):
    return [(r["pair_id"], naive(r["crawled_at"]), r["order_key"], r["split"]) for r in load_pairs(d)]


def q_quarantine_summary(d):
    by = {}
    for pid, shard, _, col, reason in q_quarantine_bad_rows(d):
        a = by.setdefault((shard, col, reason), [0, set()])
        a[0] += 1
        a[1].add(pid)
    return [(*k, a[0], len(a[1])) for k, a in by.items()]


def q_thread_split_leakage(d):
    by = {}
    for r in load_pairs(d):
        a = by.setdefault(r["thread_id"], [0, 0])
        a[0 if r["split"] == "train" else 1] += 1
    return [(t, a[0], a[1]) for t, a in by.items() if a[0] and a[1]]


def q_report_quarantine(d):
    out = []
    for r in rows(d, "eval_reports"):
        if readable(r["body"]) is None:
            out.append(r["report_id"])
    return out


def verdicts(d):
    """{(run, role): {pair: right}} of pairs with both sides scored, by their latest scoring."""
    latest = {}
    for r in rows(d, "seq_logprobs"):
        key, when = (r["run_id"], r["model_role"], r["pair_id"], r["side"]), (r["scored_at"], r["score_id"])
        if key not in latest or when > latest[key][0]:
            latest[key] = (when, seq_mean(r))
    out = {}
    for (run, role, pair, side), (_, chosen) in latest.items():
        other = latest.get((run, role, pair, "rejected"))
        if side == "chosen" and other:
            known = chosen is not None and other[1] is not None
            out.setdefault((run, role), {})[pair] = known and chosen > other[1]
    return out


def q_tuning_gain(d):
    v, out = verdicts(d), []
    runs = sorted({run for run, role in v if role == "policy"})
    for run in runs:
        rivals = {"frozen": v.get((run, "reference"), {})} | {o: v[o, "policy"] for o in runs if o != run}
        for against, other in rivals.items():
            own = v[run, "policy"]
            shared = own.keys() & other.keys()
            if not shared:
                continue
            a = sum(own[p] and not other[p] for p in shared)
            b = sum(other[p] and not own[p] for p in shared)
            tail = sum(math.comb(a + b, k) for k in range(min(a, b) + 1)) / 2 ** (a + b)
            out.append((run, against, len(shared), a, b, (a - b) / len(shared), min(1.0, 2 * tail)))
    return out


def q_accuracy_slices(d):
    newest = {r["pair_id"]: r for r in sorted(valid_rows(d), key=lambda r: r["crawled_at"])}
    counts = {}
    for (run, role), pairs in verdicts(d).items():
        for pair, right in pairs.items():
            r = newest.get(pair)
            if role != "policy" or r is None or not kept(r["score_delta"]):
                continue
            c, j = (sum(len(t[1]) for t in branch(r[side], r["prompt"])) for side in ("chosen", "rejected"))
            slices = {
                "source": source_of(r["shard"]),
                "vote_gap": str(max(g for g in (0, 1, 2, 5, 10, 20, 50) if g < r["score_delta"])),
                "prompt_turns": str(len(r["prompt"])),
                "longer_branch": "chosen" if c > j else "rejected" if j > c else "equal",
            }
            for s in slices.items():
                n = counts.setdefault((run, *s), [0, 0])
                n[0] += 1
                n[1] += right
    return [(*k, n, ok, ok / n) for k, (n, ok) in counts.items()]


def q_leak_free_splits(d):
    pairs, leader = load_pairs(d), {}

    def find(x):
        while leader.setdefault(x, x) != x:
            x = leader[x]
        return x

    for r in pairs:
        for other in (("thread", r["thread_id"]), ("prompt", tuple(r["prompt"]))):
            leader[find(("pair", r["pair_id"]))] = find(other)
    lowest, sizes = {}, {}
    for r in pairs:
        root = find(("pair", r["pair_id"]))
        lowest[root] = min(lowest.get(root, r["pair_id"]), r["pair_id"])
        sizes[root] = sizes.get(root, 0) + 1
    target, taken, test = math.ceil(len(pairs) * 0.05), 0, set()
    for root in sorted(lowest, key=lambda g: hashlib.md5(f"42:{lowest[g]}".encode()).hexdigest()):
        if sizes[root] <= target:
            if taken < target:
                test.add(root)
            taken += sizes[root]
    roots = [(r, find(("pair", r["pair_id"]))) for r in pairs]
    return [(r["pair_id"], r["thread_id"], naive(r["crawled_at"]), lowest[g], "test" if g in test else "train")
            for r, g in roots]


def run_load(d, data):
    return load_pairs(d, source=data["source"], test_split=0.05 if data["test_split"] is None else data["test_split"],
                      seed=42 if data["seed"] is None else data["seed"], threshold=data["score_delta_threshold"] or 0.0)


def q_run_split_overlap(d):
    ids = {}
    for run in rows(d, "eval_runs"):
        pairs = run_load(d, run["data"])
        ids[run["run_id"]] = [{r["pair_id"] for r in pairs if r["split"] == s} for s in ("test", "train")]
    return [(a, b, len(ids[a][0]), len(ids[a][0] & ids[b][0]), len(ids[a][0] & ids[b][1])) for a in ids for b in ids]


def q_train_reward_model(d):
    import numpy as np

    def features(r, side):
        found = [w for t in branch(r[side], r["prompt"]) for w in words(t[1])]
        return np.log1p(np.bincount([H(w) % 256 for w in found], minlength=256))

    pairs = load_pairs(d)
    x = np.array([features(r, "chosen") - features(r, "rejected") for r in pairs])
    split = np.array([r["split"] for r in pairs])
    train, w = x[split == "train"], np.zeros(256)
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(train @ w))
        slope = -(train.T @ p) / len(train) + 0.01 * w
        curve = (train.T * (p * (1 - p))) @ train / len(train) + 0.01 * np.eye(256)
        w -= np.linalg.solve(curve, slope)
    return [(s, int((split == s).sum()), float((x[split == s] @ w > 0).mean()),
             float(np.logaddexp(0, -(x[split == s] @ w)).mean())) for s in ("train", "test") if (split == s).any()]


def copied_passages(generations, corpus, n=8):
    """Longest common runs of words, comparing every text with every corpus text that shares n words in a row."""
    places = {}
    for pair_id, text in corpus:
        tokens = words(text)
        for i in range(len(tokens) - n + 1):
            places.setdefault(tuple(tokens[i : i + n]), []).append((pair_id, tokens, i))
    result = []
    for gen_id, run_id, text in generations:
        tokens, best = words(text), None
        for i in range(len(tokens) - n + 1):
            for pair_id, other, j in places.get(tuple(tokens[i : i + n]), ()):
                size = n
                while tokens[i + size : i + size + 1] and tokens[i + size : i + size + 1] == other[j + size : j + size + 1]:
                    size += 1
                best = min(best or (0,), (-size, i, pair_id))
        if best:
            size, start, pair_id = -best[0], *best[1:]
            result.append((gen_id, run_id, start, size, " ".join(tokens[start : start + size]), pair_id))
    return result


def q_copied_passages(d):
    corpus = [(r["pair_id"], last_assistant(r["chosen"])) for r in load_pairs(d) if r["split"] == "train"]
    texts = [(g["gen_id"], g["run_id"], g["text"]) for g in unique_gens(d) if g["text"] is not None]
    return copied_passages(texts, [(pair_id, text) for pair_id, text in corpus if text])
