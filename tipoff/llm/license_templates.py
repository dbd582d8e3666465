"""Wording of common licences and notices as templates.

``<<beginOptional>>...<<endOptional>>`` may be missing; ``<<var;match=N>>``
stands for up to N words of any kind. All other words must be there as written;
case, punctuation and line breaks do not matter.
"""

WARRANTY = """the software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in
the software."""

REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_WARRANTY = """This software is provided by <<var;match=12>> "as is" and any express or implied warranties, including,
but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no
event shall <<var;match=12>> be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or
business interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort
(including negligence or otherwise) arising in any way out of the use of this software, even if advised of the
possibility of such damage."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. The software is
provided "as is" and <<var;match=12>> {disclaims} all warranties with regard to this software including all implied
warranties of merchantability and fitness. In no event shall <<var;match=12>> be liable for any special, direct,
indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an
action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of
this software."""

TEMPLATES = {
    "mit": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall
        be included in all copies or substantial portions of the Software. """ + WARRANTY,
        "<<beginOptional>>is<<endOptional>> released under the <<beginOptional>>terms of the<<endOptional>> MIT License",
        "licensed under the <<beginOptional>>terms of the<<endOptional>> MIT License",
    ],
    "isc": [
        ISC.format(disclaims="disclaims"),
        ISC.format(disclaims="disclaim"),  # several holders
    ],
    "bsd": [
        REDISTRIBUTION + """ <<beginOptional>><<beginOptional>>3.<<endOptional>> Neither the name of
        <<var;match=12>> nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission.<<endOptional>> """ + BSD_WARRANTY,
        "licensed under the <<var;match=2>> BSD <<var;match=2>> License",
    ],
    "apache": [
        """Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        <<var;match=8>><<endOptional>>""",
    ],
    "gpl": [
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        <<beginOptional>>Lesser<<endOptional>> <<beginOptional>>Affero<<endOptional>> General Public License as published
        by the Free Software Foundation""",
        """licensed under the <<beginOptional>>terms of the<<endOptional>> GNU <<beginOptional>>Lesser<<endOptional>>
        <<beginOptional>>Affero<<endOptional>> General Public License""",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "cc-by-nc": [
        "licensed under <<beginOptional>>a<<endOptional>> CC BY-NC <<beginOptional>>4.0<<endOptional>>",
        "licensed under a Creative Commons Attribution-NonCommercial <<var;match=3>> License",
    ],
    "cc-by": [
        "licensed under <<beginOptional>>a<<endOptional>> CC BY 4.0",
        "licensed under a Creative Commons Attribution <<beginOptional>>4.0<<endOptional>> "
        "<<beginOptional>>International<<endOptional>> License",
    ],
}
